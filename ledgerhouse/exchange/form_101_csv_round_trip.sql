-- uses: form_101
SELECT * REPLACE (
    nullif(chapter, '') AS chapter, nullif(ledger_account, '') AS ledger_account,
    nullif(characteristic, '') AS characteristic
)
FROM form_101
