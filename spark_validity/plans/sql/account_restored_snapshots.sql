-- One row per delivered date and account with a run on that date.
SELECT snapshot_date, account_id, status, tariff_code, branch_code, credit_limit, contact_email
FROM <<account_snapshot_history>> AS h
JOIN (SELECT DISTINCT snapshot_date FROM account_snapshots) AS d ON snapshot_date BETWEEN valid_from AND valid_to
