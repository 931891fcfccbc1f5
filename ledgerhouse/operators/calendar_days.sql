-- Every day on which a balance is kept or a posting is booked.
SELECT CAST(range AS DATE) AS on_date FROM range(DATE '2017-12-31', DATE '2018-04-01', INTERVAL 1 DAY)
UNION
SELECT oper_date FROM ft_posting_f
