SELECT * FROM ledger_entries ANTI JOIN ledger_revisions USING (account_id, txid)
UNION
SELECT * EXCLUDE (revision_id, received_at)
FROM ledger_revisions
QUALIFY txid IS NULL OR row_number()
    OVER (PARTITION BY account_id, txid ORDER BY received_at DESC, revision_id DESC) = 1
