-- One pass of the same-start rule over valid, non-inverted versions.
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
, nx AS (
  SELECT *, lead(f) OVER w AS nf, lead(t) OVER w AS nt
  FROM ok WHERE f <= t WINDOW w AS (PARTITION BY tariff_code ORDER BY f, line_no)
)
SELECT line_no, tariff_code,
  strftime(make_timestamp(CASE WHEN nf = f THEN nt + 1 ELSE f END * 1000000), '%Y-%m-%d %H:%M:%S') AS valid_from,
  strftime(make_timestamp(t * 1000000), '%Y-%m-%d %H:%M:%S') AS valid_to
FROM nx
