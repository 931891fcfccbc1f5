-- The delivery is made part of every id, so that deliveries cannot mix.
-- uses: load_postings
SELECT * REPLACE (
    [delivery_id, credit_account_rk] AS credit_account_rk, [delivery_id, debet_account_rk] AS debet_account_rk
)
FROM load_postings
