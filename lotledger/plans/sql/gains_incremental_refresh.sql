WITH revised AS ${ledger_upsert}
SELECT *, account_id IN (SELECT account_id FROM ledger_revisions) AS refreshed
FROM (WITH ledger_entries AS (SELECT * FROM revised) SELECT * FROM ${realized_gains})
