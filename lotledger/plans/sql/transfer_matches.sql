WITH moved AS (
    SELECT DISTINCT account_id, txid, time, type, asset, amount
    FROM ledger_entries
    WHERE txid IS NOT NULL AND asset NOT IN ('ZEUR', 'EUR.HOLD')
)
SELECT w.account_id AS from_account, w.txid AS from_txid, w.time AS sent_at,
       d.account_id AS to_account, d.txid AS to_txid, d.time AS arrived_at, d.asset, d.amount
FROM moved w JOIN moved d
    ON w.asset = d.asset AND w.amount = -d.amount AND w.account_id != d.account_id
    AND d.time BETWEEN w.time AND w.time + INTERVAL 2 HOUR
WHERE w.type = 'withdrawal' AND w.amount < 0 AND d.type = 'deposit'
QUALIFY row_number() OVER (PARTITION BY w ORDER BY d.time, d.account_id, d.txid) = 1
    AND row_number() OVER (PARTITION BY d ORDER BY w.time DESC, w.account_id, w.txid) = 1
