-- uses: load_exchange_rates
SELECT * REPLACE ([delivery_id, currency_rk] AS currency_rk) FROM load_exchange_rates
