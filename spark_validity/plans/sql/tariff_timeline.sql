-- One version per tariff and second: the latest start wins, then the later line.
WITH fixed AS (
  SELECT *, CAST(epoch(valid_from::TIMESTAMP) AS BIGINT) AS f, CAST(epoch(valid_to::TIMESTAMP) AS BIGINT) + 1 AS e
  FROM <<tariff_resolve_conflicts>>
),
points AS (SELECT tariff_code, f AS x FROM fixed UNION SELECT tariff_code, e FROM fixed),
spans AS (SELECT tariff_code, x, lead(x) OVER (PARTITION BY tariff_code ORDER BY x) AS y FROM points),
counting AS (
  SELECT v.line_no, v.f, s.x, s.y
  FROM spans AS s JOIN fixed AS v ON v.tariff_code = s.tariff_code AND v.f <= s.x AND s.y <= v.e
  QUALIFY row_number() OVER (PARTITION BY s.tariff_code, s.x ORDER BY v.f DESC, v.line_no DESC) = 1
),
runs AS (
  SELECT *, sum(CASE WHEN x = before THEN 0 ELSE 1 END) OVER (PARTITION BY line_no, f ORDER BY x) AS run
  FROM (SELECT *, lag(y) OVER (PARTITION BY line_no, f ORDER BY x) AS before FROM counting)
),
periods AS (SELECT line_no, f, min(x) AS x, max(y) AS y FROM runs GROUP BY line_no, f, run)
SELECT line_no, tariff_code, rate, currency, unit, label,
  strftime(make_timestamp(x * 1000000), '%Y-%m-%d %H:%M:%S') AS valid_from,
  strftime(make_timestamp((y - 1) * 1000000), '%Y-%m-%d %H:%M:%S') AS valid_to
FROM periods JOIN fixed USING (line_no, f)
