-- uses: postings_in_roubles
SELECT oper_date, count(*) AS postings,
       count(*) FILTER (credit_amount_rub IS NULL OR debet_amount_rub IS NULL) AS incomplete,
       count(*) FILTER (abs(credit_amount_rub - debet_amount_rub) > 1) AS unbalanced,
       CAST(sum(coalesce(credit_amount_rub, 0)) AS DECIMAL(23, 8)) AS credit_rub,
       CAST(sum(coalesce(debet_amount_rub, 0)) AS DECIMAL(23, 8)) AS debet_rub,
       CAST(debet_rub - credit_rub AS DECIMAL(23, 8)) AS difference
FROM postings_in_roubles
GROUP BY oper_date
