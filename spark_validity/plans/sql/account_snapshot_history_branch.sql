-- One row per unbroken run of an account's servicing branch.
WITH snaps AS (SELECT DISTINCT account_id, snapshot_date, branch_code FROM account_snapshots),
lagged AS (
  SELECT *, branch_code IS DISTINCT FROM lag(branch_code) OVER w OR lag(snapshot_date) OVER w IS NULL AS st
  FROM snaps WINDOW w AS (PARTITION BY account_id ORDER BY snapshot_date)
),
runs AS (SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS run FROM lagged)
SELECT account_id, branch_code, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to
FROM runs GROUP BY account_id, run, branch_code
