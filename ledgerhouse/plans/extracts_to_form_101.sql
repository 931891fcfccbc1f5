-- uses: standard_reports, load_warehouse
-- with: ft_posting_f = delivered_postings, ft_balance_f = delivered_snapshots, md_account_d = delivered_accounts
-- with: md_exchange_rate_d = delivered_rates, report_labels = delivered_labels
SELECT * RENAME (book AS delivery_id)
FROM standard_reports
WHERE from_date = DATE '2018-01-01' AND book NOT IN (SELECT delivery_id FROM load_warehouse WHERE status <> 'COMPLETED')
