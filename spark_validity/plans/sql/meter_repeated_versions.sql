-- All rows of meter and payload groups with two or more rows.
WITH v AS (
  SELECT meter_id, site_id, tariff_code, seal_date, valid_from, valid_to FROM meter_periods
  WHERE meter_id IS NOT NULL AND valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_from <= valid_to
),
sized AS (SELECT *, count(*) OVER (PARTITION BY meter_id, site_id, tariff_code, seal_date) AS n FROM v),
rep AS (SELECT meter_id, site_id, tariff_code, seal_date, valid_from, valid_to FROM sized WHERE n >= 2)
SELECT * FROM rep
