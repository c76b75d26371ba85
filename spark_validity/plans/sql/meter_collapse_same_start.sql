-- Largest end per meter, payload and start among run edges.
WITH v AS (
  SELECT meter_id, site_id, tariff_code, seal_date, valid_from, valid_to FROM meter_periods
  WHERE meter_id IS NOT NULL AND site_id IS NOT NULL AND tariff_code IS NOT NULL AND seal_date IS NOT NULL
    AND valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_from <= valid_to
),
nb AS (
  SELECT *, lag(valid_to) OVER w AS last, lead(valid_from) OVER w AS next FROM v
  WINDOW w AS (PARTITION BY meter_id, site_id, tariff_code, seal_date ORDER BY valid_from, valid_to)
)
SELECT meter_id, site_id, tariff_code, seal_date, valid_from, max(valid_to) AS valid_to FROM nb WHERE last IS NULL OR next IS NULL GROUP BY ALL
