-- Per delivery: accounts new, changed, back in an earlier state, and missing since the delivery before.
WITH snaps AS (
  SELECT DISTINCT snapshot_date, account_id, {'s': status, 't': tariff_code, 'b': branch_code, 'c': credit_limit, 'm': contact_email} AS state
  FROM account_snapshots
),
steps AS (
  SELECT *, lag(snapshot_date) OVER w AS before, lag(state) OVER w AS was
  FROM snaps WINDOW w AS (PARTITION BY account_id ORDER BY snapshot_date)
),
marked AS (
  SELECT *, before IS NOT NULL AND state IS DISTINCT FROM was AS changed,
    EXISTS (SELECT 1 FROM snaps AS o WHERE o.account_id = s.account_id AND o.snapshot_date < s.snapshot_date AND o.state IS NOT DISTINCT FROM s.state) AS seen
  FROM steps AS s
),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous FROM (SELECT DISTINCT snapshot_date FROM snaps)),
gone AS (
  SELECT d.snapshot_date, count(*) AS missing FROM dates AS d JOIN snaps AS p ON p.snapshot_date = d.previous
  WHERE NOT EXISTS (SELECT 1 FROM snaps AS o WHERE o.snapshot_date = d.snapshot_date AND o.account_id = p.account_id)
  GROUP BY d.snapshot_date
)
SELECT snapshot_date, count(*) AS accounts, count(*) FILTER (before IS NULL) AS new_accounts, count(*) FILTER (changed) AS changed,
  count(*) FILTER (changed AND seen) AS reverted, coalesce(any_value(missing), 0) AS missing
FROM marked LEFT JOIN gone USING (snapshot_date) GROUP BY snapshot_date
