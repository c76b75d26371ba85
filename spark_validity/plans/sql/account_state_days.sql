-- Accounts and account days per month, branch and status, counted day by day.
SELECT date_trunc('month', day)::DATE AS month, branch_code, status,
  count(DISTINCT account_id) AS accounts, count(*) AS account_days
FROM (
  SELECT account_id, branch_code, status, unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY)) AS day
  FROM <<account_snapshot_history>> AS h
) AS days
GROUP BY ALL
