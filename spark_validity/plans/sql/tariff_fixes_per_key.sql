-- Per tariff with any: versions lying inside another version of the tariff.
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
SELECT tariff_code, count(*) AS fixes FROM contained GROUP BY tariff_code
