-- Per account: snapshot dates not covered by a repaired row of equal payload.
WITH env AS (
  SELECT row_number() OVER () AS rid, account_id, status, tariff_code, branch_code, credit_limit, contact_email,
    date_diff('day', DATE '1970-01-01', min(snapshot_date)) AS f,
    date_diff('day', DATE '1970-01-01', max(snapshot_date)) + 1 AS e
  FROM account_snapshots GROUP BY account_id, status, tariff_code, branch_code, credit_limit, contact_email
),
pts AS (SELECT DISTINCT account_id, f AS x FROM env UNION SELECT DISTINCT account_id, e FROM env),
elem AS (SELECT account_id, x, lead(x) OVER (PARTITION BY account_id ORDER BY x) AS y FROM pts),
kept AS (
  SELECT p.rid, el.x, el.y FROM env p JOIN elem el ON el.account_id = p.account_id AND el.y IS NOT NULL AND p.f <= el.x AND el.y <= p.e
  WHERE NOT EXISTS (SELECT 1 FROM env c WHERE c.account_id = p.account_id AND c.rid <> p.rid
                    AND p.f <= c.f AND c.e <= p.e AND c.f <= el.x AND el.y <= c.e)
),
runs AS (
  SELECT rid, x, y, sum(CASE WHEN x = prev_y THEN 0 ELSE 1 END) OVER (PARTITION BY rid ORDER BY x) AS run
  FROM (SELECT *, lag(y) OVER (PARTITION BY rid ORDER BY x) AS prev_y FROM kept)
),
fixed AS (
  SELECT g.account_id, g.status, g.tariff_code, g.branch_code, g.credit_limit, g.contact_email, min(r.x) AS f, max(r.y) AS e
  FROM runs r JOIN env g USING (rid)
  GROUP BY g.rid, g.account_id, g.status, g.tariff_code, g.branch_code, g.credit_limit, g.contact_email, r.run
)
, s AS (SELECT DISTINCT account_id, status, tariff_code, branch_code, credit_limit, contact_email,
          date_diff('day', DATE '1970-01-01', snapshot_date) AS d FROM account_snapshots)
SELECT account_id, count(*) AS lost_dates FROM s
WHERE NOT EXISTS (SELECT 1 FROM fixed x WHERE x.account_id = s.account_id AND x.f <= s.d AND s.d < x.e
  AND (x.status, x.tariff_code, x.branch_code, x.credit_limit, x.contact_email)
      IS NOT DISTINCT FROM (s.status, s.tariff_code, s.branch_code, s.credit_limit, s.contact_email))
GROUP BY account_id
