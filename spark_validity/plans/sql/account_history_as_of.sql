-- The state of every account on 2024-03-31 in the repaired history.
SELECT * FROM <<account_envelope_repaired>> AS h
WHERE DATE '2024-03-31' BETWEEN valid_from AND valid_to
