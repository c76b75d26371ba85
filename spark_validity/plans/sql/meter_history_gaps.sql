-- Periods of a meter between covered days that no row covers.
WITH covered AS (
  SELECT meter_id, valid_from, max(valid_to) OVER (
    PARTITION BY meter_id ORDER BY valid_from, valid_to ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_to
  FROM meter_periods WHERE valid_from < valid_to
)
SELECT meter_id, seen_to AS gap_from, valid_from AS gap_to, valid_from - seen_to AS days
FROM covered WHERE valid_from > seen_to
