-- Relation of each valid version to the next one of its tariff.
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
  SELECT *, lead(f) OVER w AS nf, lead(t) OVER w AS nt, lead(line_no) OVER w AS nl
  FROM ok WINDOW w AS (PARTITION BY tariff_code ORDER BY f, line_no)
)
SELECT line_no, tariff_code,
  CASE WHEN f > t THEN 'inverted' WHEN nl IS NULL THEN 'none' WHEN nf = f THEN 'same_start'
       WHEN nt <= t THEN 'contains_next' WHEN nf <= t THEN 'partial' ELSE 'none' END AS conflict
FROM nx
