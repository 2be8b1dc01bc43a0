-- Each step passes the cost that first arose n swaps back one swap further on.
WITH RECURSIVE trades AS MATERIALIZED ${trade_transactions},
links AS MATERIALIZED (
    SELECT a.account_id, a.refid, refid_foundings, quantity / amount_buy AS share
    FROM ${fifo_allocations} a JOIN trades t ON t.account_id = a.account_id AND t.refid = a.refid_foundings
    WHERE asset NOT IN ('ZEUR', 'EUR.HOLD')
),
flows AS (
    SELECT account_id, refid,
           CASE WHEN t.asset_sell IS NULL THEN value_buy
               WHEN t.asset_sell IN ('ZEUR', 'EUR.HOLD') THEN -amount_sell END AS cost
    FROM trades t JOIN ${priced_transactions} p USING (account_id, refid)
    UNION ALL
    SELECT l.account_id, l.refid, sum(cost * share)
    FROM flows f JOIN links l ON l.account_id = f.account_id AND l.refid_foundings = f.refid
    GROUP BY l.account_id, l.refid
)
SELECT account_id, refid, time, asset_sell, coalesce(amount_buy, 0)::DOUBLE AS proceeds,
       coalesce(sum(cost), 0) AS basis, proceeds - basis AS gain
FROM trades JOIN flows USING (account_id, refid)
WHERE asset_buy IN ('ZEUR', 'EUR.HOLD') AND asset_sell NOT IN ('ZEUR', 'EUR.HOLD')
GROUP BY account_id, refid, time, asset_sell, amount_buy
