-- uses: feed_postings
SELECT * FROM ft_posting_f UNION ALL SELECT * FROM feed_postings
