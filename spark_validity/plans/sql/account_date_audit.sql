-- Rows, accounts and repeated rows per calendar date between the first and last snapshot.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS snapshot_date FROM account_snapshots
),
per AS (
  SELECT snapshot_date, count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts FROM account_snapshots GROUP BY 1
),
dist AS (SELECT snapshot_date, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM account_snapshots) GROUP BY 1)
SELECT d.snapshot_date, coalesce(n_rows, 0) AS n_rows, coalesce(n_accounts, 0) AS n_accounts,
  coalesce(n_rows - n_distinct, 0) AS repeated_rows, coalesce(n_rows, 0) > 0 AS present
FROM days d LEFT JOIN per USING (snapshot_date) LEFT JOIN dist USING (snapshot_date)
