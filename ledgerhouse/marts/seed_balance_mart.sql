-- uses: opening_snapshot
SELECT s.* FROM opening_snapshot s JOIN md_account_d USING (account_rk)
