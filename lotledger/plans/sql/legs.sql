SELECT *, coalesce(amount < 0, false) AS is_sell
FROM (SELECT DISTINCT * FROM ledger_entries)
WHERE txid IS NOT NULL
