-- Exact key count and largest versions per key (percentiles are approximate and not stated here).
SELECT count(*) AS keys, max(n) AS max_versions FROM (SELECT tariff_code, count(*) AS n FROM tariff_export GROUP BY 1)
