-- Each account's distinct states with their first and last snapshot date.
SELECT account_id, status, tariff_code, branch_code, credit_limit, contact_email,
  min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to
FROM account_snapshots GROUP BY ALL
