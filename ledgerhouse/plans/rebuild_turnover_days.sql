-- uses: account_turnover_mart, feed_postings
-- with: ft_posting_f = postings_with_feed
SELECT *, on_date IN (SELECT oper_date FROM feed_postings) AS rebuilt FROM account_turnover_mart
