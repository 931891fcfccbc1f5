-- uses: posting_legs
-- with: ft_posting_f = feed_postings
SELECT account_rk, side, amount FROM posting_legs
