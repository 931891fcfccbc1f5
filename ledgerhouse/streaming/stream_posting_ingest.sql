SELECT DISTINCT *,
       if(oper_date IS NULL OR credit_account_rk IS NULL OR debet_account_rk IS NULL,
          'quarantined', 'accepted') AS status,
       CASE WHEN oper_date IS NULL THEN 'oper_date' WHEN credit_account_rk IS NULL THEN 'credit_account_rk'
            WHEN debet_account_rk IS NULL THEN 'debet_account_rk' END AS reject_reason
FROM posting_feed
