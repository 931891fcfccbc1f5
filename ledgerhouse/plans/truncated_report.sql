-- uses: form_101
-- with: ft_balance_f = upsert_balance_snapshots, md_account_d = merge_account_versions, ft_posting_f = no_postings
SELECT * FROM form_101
