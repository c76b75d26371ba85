-- All meter rows in order with their 1-based position.
SELECT *, row_number() OVER (ORDER BY meter_id NULLS FIRST, valid_from NULLS FIRST, valid_to NULLS FIRST,
  site_id NULLS FIRST, tariff_code NULLS FIRST, seal_date NULLS FIRST) AS row_pos
FROM (SELECT meter_id, site_id, tariff_code, seal_date, valid_from, valid_to FROM meter_periods)
