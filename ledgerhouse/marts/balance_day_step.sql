-- uses: account_balance_mart
SELECT * FROM account_balance_mart WHERE on_date = DATE '2018-01-01'
