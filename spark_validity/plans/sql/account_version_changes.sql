-- The columns that changed from one version of an account to the next.
SELECT account_id, lag(valid_from) OVER w AS previous_from, valid_from,
  list_filter([
    CASE WHEN status IS DISTINCT FROM lag(status) OVER w THEN 'status' END,
    CASE WHEN tariff_code IS DISTINCT FROM lag(tariff_code) OVER w THEN 'tariff_code' END,
    CASE WHEN branch_code IS DISTINCT FROM lag(branch_code) OVER w THEN 'branch_code' END,
    CASE WHEN credit_limit IS DISTINCT FROM lag(credit_limit) OVER w THEN 'credit_limit' END,
    CASE WHEN contact_email IS DISTINCT FROM lag(contact_email) OVER w THEN 'contact_email' END
  ], lambda c: c IS NOT NULL) AS changed_columns
FROM <<account_snapshot_history>> AS h
WINDOW w AS (PARTITION BY account_id ORDER BY valid_from)
QUALIFY lag(valid_from) OVER w IS NOT NULL
