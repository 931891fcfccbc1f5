-- uses: account_turnover_corrected
SELECT * FROM account_turnover_corrected
