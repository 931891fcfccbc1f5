SELECT *, CAST(credit_amount * CAST(copies - 1 AS INTEGER) AS DECIMAL(23, 8)) AS excess_credit,
       CAST(debet_amount * CAST(copies - 1 AS INTEGER) AS DECIMAL(23, 8)) AS excess_debet
FROM (SELECT *, count(*) AS copies FROM ft_posting_f GROUP BY ALL)
WHERE copies > 1
