-- uses: account_balance_corrected
-- with: ft_posting_f = postings_with_feed
SELECT * FROM account_balance_corrected
