-- One row per unbroken run of an account's state.
WITH snaps AS (SELECT DISTINCT account_id, snapshot_date, status, tariff_code, branch_code, credit_limit, contact_email FROM account_snapshots)
, lagged AS (
  SELECT *, (status, tariff_code, branch_code, credit_limit, contact_email)
    IS DISTINCT FROM lag((status, tariff_code, branch_code, credit_limit, contact_email)) OVER w
    OR lag(snapshot_date) OVER w IS NULL AS st
  FROM snaps WINDOW w AS (PARTITION BY account_id ORDER BY snapshot_date)
),
runs AS (SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS run FROM lagged)
SELECT account_id, status, tariff_code, branch_code, credit_limit, contact_email,
  min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to
FROM runs GROUP BY account_id, run, status, tariff_code, branch_code, credit_limit, contact_email
