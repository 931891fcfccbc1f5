-- uses: form_101
-- with: ft_balance_f = upsert_balance_snapshots, md_account_d = merge_account_versions
SELECT * FROM form_101
