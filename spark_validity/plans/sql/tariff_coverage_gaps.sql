-- Per tariff, closed periods inside its repaired span that no repaired version covers.
WITH src AS (
  SELECT *,
    CASE WHEN regexp_full_match(valid_from, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(valid_from, '%Y-%m-%d %H:%M:%S') END AS pf,
    CASE WHEN regexp_full_match(valid_to, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(valid_to, '%Y-%m-%d %H:%M:%S') END AS pt
  FROM tariff_export
),
ok AS (
  SELECT *, CAST(epoch(pf) AS BIGINT) AS f, CAST(epoch(pt) AS BIGINT) AS t, CAST(epoch(pt) AS BIGINT) + 1 AS e
  FROM src WHERE pf IS NOT NULL AND pt IS NOT NULL
)
, good AS (SELECT * FROM ok WHERE f <= t),
pts AS (SELECT DISTINCT tariff_code, f AS x FROM good UNION SELECT DISTINCT tariff_code, e FROM good),
elem AS (SELECT tariff_code, x, lead(x) OVER (PARTITION BY tariff_code ORDER BY x) AS y FROM pts),
kept AS (
  SELECT p.line_no, el.x, el.y
  FROM good p JOIN elem el ON el.tariff_code = p.tariff_code AND el.y IS NOT NULL AND p.f <= el.x AND el.y <= p.e
  WHERE NOT EXISTS (
    SELECT 1 FROM good c
    WHERE c.tariff_code = p.tariff_code AND c.line_no <> p.line_no
      AND p.f <= c.f AND c.e <= p.e AND (p.f <> c.f OR p.e <> c.e OR p.line_no < c.line_no)
      AND c.f <= el.x AND el.y <= c.e)
),
runs AS (
  SELECT line_no, x, y, sum(CASE WHEN x = prev_y THEN 0 ELSE 1 END) OVER (PARTITION BY line_no ORDER BY x) AS run
  FROM (SELECT *, lag(y) OVER (PARTITION BY line_no ORDER BY x) AS prev_y FROM kept)
),
fixed AS (
  SELECT g.line_no, g.tariff_code, g.rate, g.currency, g.unit, g.label, min(r.x) AS f, max(r.y) AS e
  FROM runs r JOIN good g USING (line_no)
  GROUP BY g.line_no, g.tariff_code, g.rate, g.currency, g.unit, g.label, r.run
)
, prior AS (
  SELECT tariff_code, f, max(e) OVER (PARTITION BY tariff_code ORDER BY f, e, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
  FROM fixed
)
SELECT tariff_code,
  strftime(make_timestamp(covered * 1000000), '%Y-%m-%d %H:%M:%S') AS gap_from,
  strftime(make_timestamp((f - 1) * 1000000), '%Y-%m-%d %H:%M:%S') AS gap_to
FROM prior WHERE covered IS NOT NULL AND f > covered
