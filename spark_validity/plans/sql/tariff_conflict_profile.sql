-- Per tariff: rows, rejected, inverted, contained and partially overlapping versions.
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
contained AS (
  SELECT DISTINCT c.line_no, c.tariff_code FROM good c JOIN good p
    ON p.tariff_code = c.tariff_code AND p.line_no <> c.line_no
   AND p.f <= c.f AND c.t <= p.t AND (p.f <> c.f OR p.t <> c.t OR p.line_no < c.line_no)
)
, nx AS (
  SELECT *, lead(f) OVER w AS nf, lead(t) OVER w AS nt FROM good
  WINDOW w AS (PARTITION BY tariff_code ORDER BY f, line_no)
)
SELECT s.tariff_code, count(*) AS n_rows,
  count(*) FILTER (WHERE s.pf IS NULL OR s.pt IS NULL) AS n_rejected,
  count(*) FILTER (WHERE s.pf > s.pt) AS n_inverted,
  coalesce(any_value(c.n), 0) AS n_contained,
  coalesce(any_value(q.n), 0) AS n_partial
FROM src s
LEFT JOIN (SELECT tariff_code, count(*) AS n FROM contained GROUP BY 1) c USING (tariff_code)
LEFT JOIN (SELECT tariff_code, count(*) AS n FROM nx WHERE nf > f AND nf <= t AND nt > t GROUP BY 1) q USING (tariff_code)
GROUP BY s.tariff_code
