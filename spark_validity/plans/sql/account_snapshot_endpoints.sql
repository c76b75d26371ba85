-- The first and last snapshot row of each account and distinct state.
WITH d AS (SELECT DISTINCT * FROM account_snapshots),
r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, status, tariff_code, branch_code, credit_limit, contact_email ORDER BY snapshot_date) AS a,
            row_number() OVER (PARTITION BY account_id, status, tariff_code, branch_code, credit_limit, contact_email ORDER BY snapshot_date DESC) AS b
  FROM d
)
SELECT snapshot_date, account_id, status, tariff_code, branch_code, credit_limit, contact_email, loaded_at FROM r WHERE a = 1 OR b = 1
