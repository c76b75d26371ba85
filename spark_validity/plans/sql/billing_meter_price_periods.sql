-- Shared seconds of meter assignments and tariff versions with the same tariff.
WITH assigned AS (
  SELECT meter_id, site_id, seal_date, tariff_code, valid_from::TIMESTAMP AS f,
    CASE WHEN valid_to = DATE '9999-12-31' THEN TIMESTAMP '9999-12-31 23:59:59'
      ELSE valid_to::TIMESTAMP - INTERVAL 1 SECOND END AS t
  FROM <<meter_cleanup>> AS m
),
versions AS (
  SELECT line_no, tariff_code, rate, currency, unit, valid_from::TIMESTAMP AS f, valid_to::TIMESTAMP AS t
  FROM <<tariff_resolve_conflicts>> AS v
)
SELECT meter_id, site_id, seal_date, a.tariff_code, line_no, rate, currency, unit,
  greatest(a.f, v.f) AS valid_from, least(a.t, v.t) AS valid_to
FROM assigned AS a JOIN versions AS v ON a.tariff_code = v.tariff_code
WHERE greatest(a.f, v.f) <= least(a.t, v.t)
