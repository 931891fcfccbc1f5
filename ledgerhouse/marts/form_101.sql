-- uses: standard_reports
SELECT * EXCLUDE (book) FROM standard_reports WHERE from_date = DATE '2018-01-01'
