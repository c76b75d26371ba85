-- Meter rows repaired, then back-to-back pieces of equal payload merged (null-safe).
WITH v AS (
  SELECT meter_id, site_id, tariff_code, seal_date, valid_from, valid_to FROM meter_periods
  WHERE meter_id IS NOT NULL AND valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_from <= valid_to
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY valid_from, valid_to, site_id NULLS FIRST, tariff_code NULLS FIRST, seal_date NULLS FIRST) AS seq,
    date_diff('day', DATE '1970-01-01', valid_from) AS f, date_diff('day', DATE '1970-01-01', valid_to) AS e
  FROM v
),
pts AS (SELECT DISTINCT meter_id, f AS x FROM r UNION SELECT DISTINCT meter_id, e FROM r),
elem AS (SELECT meter_id, x, lead(x) OVER (PARTITION BY meter_id ORDER BY x) AS y FROM pts),
kept AS (
  SELECT p.meter_id, p.seq, el.x, el.y FROM r p JOIN elem el ON el.meter_id = p.meter_id AND el.y IS NOT NULL AND p.f <= el.x AND el.y <= p.e
  WHERE NOT EXISTS (SELECT 1 FROM r c WHERE c.meter_id = p.meter_id AND c.seq <> p.seq
     AND p.f <= c.f AND c.e <= p.e AND (p.f <> c.f OR p.e <> c.e OR p.seq < c.seq) AND c.f <= el.x AND el.y <= c.e)
),
runs0 AS (
  SELECT meter_id, seq, x, y, sum(CASE WHEN x = prev_y THEN 0 ELSE 1 END) OVER (PARTITION BY meter_id, seq ORDER BY x) AS run
  FROM (SELECT *, lag(y) OVER (PARTITION BY meter_id, seq ORDER BY x) AS prev_y FROM kept)
),
fixed AS (
  SELECT g.meter_id, g.site_id, g.tariff_code, g.seal_date,
    DATE '1970-01-01' + CAST(min(k.x) AS INTEGER) AS valid_from, DATE '1970-01-01' + CAST(max(k.y) AS INTEGER) AS valid_to
  FROM runs0 k JOIN r g USING (meter_id, seq)
  GROUP BY g.meter_id, g.seq, g.site_id, g.tariff_code, g.seal_date, k.run
),
lagged AS (
  SELECT *, lag(valid_to) OVER w AS pe FROM fixed
  WINDOW w AS (PARTITION BY meter_id, site_id, tariff_code, seal_date ORDER BY valid_from, valid_to)
),
runs AS (
  SELECT *, sum(CASE WHEN pe = valid_from THEN 0 ELSE 1 END) OVER (
    PARTITION BY meter_id, site_id, tariff_code, seal_date ORDER BY valid_from, valid_to ROWS UNBOUNDED PRECEDING) AS run
  FROM lagged
)
SELECT meter_id, site_id, tariff_code, seal_date, min(valid_from) AS valid_from, max(valid_to) AS valid_to
FROM runs GROUP BY meter_id, site_id, tariff_code, seal_date, run
