-- Meter rows whose key and bounds are present.
SELECT meter_id, site_id, tariff_code, seal_date, valid_from, valid_to FROM meter_periods
WHERE meter_id IS NOT NULL AND valid_from IS NOT NULL AND valid_to IS NOT NULL
