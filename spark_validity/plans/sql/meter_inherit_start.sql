-- Rows taking the start of each equal row whose next start is their own start.
WITH v AS (
  SELECT meter_id, site_id, tariff_code, seal_date, valid_from, valid_to FROM meter_periods
  WHERE meter_id IS NOT NULL AND site_id IS NOT NULL AND tariff_code IS NOT NULL AND seal_date IS NOT NULL
    AND valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_from <= valid_to
),
nb AS (
  SELECT *, lag(valid_to) OVER w AS last, lead(valid_from) OVER w AS next FROM v
  WINDOW w AS (PARTITION BY meter_id, site_id, tariff_code, seal_date ORDER BY valid_from, valid_to)
)
SELECT a.meter_id, a.site_id, a.tariff_code, a.seal_date, coalesce(b.valid_from, a.valid_from) AS valid_from, a.valid_to,
  CASE WHEN b.valid_from IS NOT NULL AND (b.last IS NULL OR b.next IS NULL) THEN NULL ELSE a.last END AS last, a.next
FROM nb a LEFT JOIN nb b ON a.meter_id = b.meter_id AND a.site_id = b.site_id AND a.tariff_code = b.tariff_code
  AND a.seal_date = b.seal_date AND b.next = a.valid_from
