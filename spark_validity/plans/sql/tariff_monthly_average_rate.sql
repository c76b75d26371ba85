-- The mean rate of each tariff and month over the seconds with a numeric rate.
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
parts AS (
  SELECT month, tariff_code, currency, unit, CAST(rate AS DOUBLE) AS rate,
    epoch(least(valid_to::TIMESTAMP + INTERVAL 1 SECOND, month + INTERVAL 1 MONTH)) - epoch(greatest(valid_from::TIMESTAMP, month::TIMESTAMP)) AS seconds
  FROM <<tariff_timeline>> JOIN months ON valid_from::TIMESTAMP < month + INTERVAL 1 MONTH AND valid_to::TIMESTAMP >= month
  WHERE regexp_full_match(rate, '-?[0-9]+(\.[0-9]+)?')
)
SELECT month, tariff_code, currency, unit, CAST(sum(seconds) AS BIGINT) AS priced_seconds, sum(rate * seconds) / sum(seconds) AS average_rate
FROM parts GROUP BY ALL
