SELECT export_id, line_no, account_id, cell['refid'] AS refid, cell['txid'] AS txid,
       TRY_CAST(cell['time'] AS TIMESTAMP) AS time, cell['type'] AS type, cell['asset'] AS asset,
       TRY_CAST(cell['amount'] AS DECIMAL(22, 10)) AS amount, TRY_CAST(cell['fee'] AS DECIMAL(22, 10)) AS fee,
       CASE WHEN amount < 0 THEN 'sell' ELSE 'buy' END AS operation
FROM ${usable_upload_lines}
WHERE kind = 'ledger'
