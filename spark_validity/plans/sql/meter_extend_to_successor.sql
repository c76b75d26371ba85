-- Edge rows extended by one hop to the equal edge row starting at their end.
WITH v AS (
  SELECT meter_id, site_id, tariff_code, seal_date, valid_from, valid_to FROM meter_periods
  WHERE meter_id IS NOT NULL AND site_id IS NOT NULL AND tariff_code IS NOT NULL AND seal_date IS NOT NULL
    AND valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_from <= valid_to
),
nb AS (
  SELECT *, lag(valid_to) OVER w AS last, lead(valid_from) OVER w AS next FROM v
  WINDOW w AS (PARTITION BY meter_id, site_id, tariff_code, seal_date ORDER BY valid_from, valid_to)
),
edges AS (SELECT * FROM nb WHERE last IS NULL OR next IS NULL OR last <> valid_from OR next <> valid_to)
SELECT a.meter_id, a.site_id, a.tariff_code, a.seal_date, a.valid_from, coalesce(b.valid_to, a.valid_to) AS valid_to, a.last, a.next
FROM edges a LEFT JOIN edges b ON a.meter_id = b.meter_id AND a.site_id = b.site_id AND a.tariff_code = b.tariff_code
  AND a.seal_date = b.seal_date AND b.valid_from = a.valid_to
