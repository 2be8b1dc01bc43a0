SELECT account_id, refid, txid, time, type, asset, amount, fee,
       CASE WHEN amount < 0 THEN 'sell' ELSE 'buy' END AS operation
FROM (SELECT DISTINCT * FROM ledger_entries)
