-- Back-to-back meter rows of equal payload merged (rows without nulls).
WITH v AS (
  SELECT meter_id, site_id, tariff_code, seal_date, valid_from, valid_to FROM meter_periods
  WHERE meter_id IS NOT NULL AND site_id IS NOT NULL AND tariff_code IS NOT NULL AND seal_date IS NOT NULL
    AND valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_from <= valid_to
),
lagged AS (
  SELECT *, lag(valid_to) OVER w AS pe FROM v
  WINDOW w AS (PARTITION BY meter_id, site_id, tariff_code, seal_date ORDER BY valid_from, valid_to)
),
runs AS (
  SELECT *, sum(CASE WHEN pe = valid_from THEN 0 ELSE 1 END) OVER (
    PARTITION BY meter_id, site_id, tariff_code, seal_date ORDER BY valid_from, valid_to ROWS UNBOUNDED PRECEDING) AS run
  FROM lagged
)
SELECT meter_id, site_id, tariff_code, seal_date, min(valid_from) AS valid_from, max(valid_to) AS valid_to
FROM runs GROUP BY meter_id, site_id, tariff_code, seal_date, run
