-- Each snapshot with the tariff version in force at midnight; the latest start wins, then the later line.
WITH snaps AS (SELECT DISTINCT snapshot_date, account_id, tariff_code FROM account_snapshots)
SELECT snapshot_date, account_id, s.tariff_code, line_no, rate, currency, unit
FROM snaps AS s
LEFT JOIN <<tariff_resolve_conflicts>> AS t
  ON s.tariff_code = t.tariff_code AND snapshot_date::TIMESTAMP BETWEEN t.valid_from::TIMESTAMP AND t.valid_to::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY snapshot_date, account_id ORDER BY t.valid_from DESC NULLS LAST, line_no DESC) = 1
