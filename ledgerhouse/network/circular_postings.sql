-- uses: transfers
SELECT x.oper_date, x.amount, x.sender AS account_a, y.sender AS account_b, z.sender AS account_c
FROM transfers x
JOIN transfers y ON y.oper_date = x.oper_date AND y.amount = x.amount AND y.sender = x.receiver
JOIN transfers z ON z.oper_date = x.oper_date AND z.amount = x.amount AND z.sender = y.receiver
WHERE z.receiver = x.sender AND x.sender < y.sender AND x.sender < z.sender AND y.sender <> z.sender
