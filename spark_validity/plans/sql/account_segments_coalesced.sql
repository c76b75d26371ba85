-- Snapshots as half-open segments to the next snapshot, back-to-back equal segments merged.
WITH snaps AS (SELECT DISTINCT account_id, snapshot_date, status, tariff_code, branch_code, credit_limit, contact_email FROM account_snapshots)
, seg AS (
  SELECT *, lead(snapshot_date) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS nd FROM snaps
),
s2 AS (SELECT * FROM seg WHERE nd IS NOT NULL),
lagged AS (
  SELECT *, lag(nd) OVER w AS pe FROM s2
  WINDOW w AS (PARTITION BY account_id, status, tariff_code, branch_code, credit_limit, contact_email ORDER BY snapshot_date, nd)
),
runs AS (
  SELECT *, sum(CASE WHEN pe = snapshot_date THEN 0 ELSE 1 END) OVER (
    PARTITION BY account_id, status, tariff_code, branch_code, credit_limit, contact_email ORDER BY snapshot_date, nd) AS run
  FROM lagged
)
SELECT account_id, status, tariff_code, branch_code, credit_limit, contact_email, min(snapshot_date) AS valid_from, max(nd) AS valid_to
FROM runs GROUP BY account_id, status, tariff_code, branch_code, credit_limit, contact_email, run
