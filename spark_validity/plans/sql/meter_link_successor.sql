-- Repeated-group rows with the end of each equal row starting where they end.
WITH v AS (
  SELECT meter_id, site_id, tariff_code, seal_date, valid_from, valid_to FROM meter_periods
  WHERE meter_id IS NOT NULL AND valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_from <= valid_to
),
sized AS (SELECT *, count(*) OVER (PARTITION BY meter_id, site_id, tariff_code, seal_date) AS n FROM v),
rep AS (SELECT meter_id, site_id, tariff_code, seal_date, valid_from, valid_to FROM sized WHERE n >= 2)
SELECT a.*, b.valid_to AS nextto FROM rep a LEFT JOIN rep b ON a.meter_id = b.meter_id AND a.site_id IS NOT DISTINCT FROM b.site_id AND a.tariff_code IS NOT DISTINCT FROM b.tariff_code AND a.seal_date IS NOT DISTINCT FROM b.seal_date AND b.valid_from = a.valid_to
