-- Step n holds the transactions at the end of some chain of n links.
WITH RECURSIVE links AS MATERIALIZED ${fifo_allocations},
chains AS (
    SELECT account_id, refid, 0::BIGINT AS step, {time: time, refid: refid} AS origin FROM ${trade_transactions}
    UNION ALL
    SELECT l.account_id, l.refid, max(step) + 1, min(origin)
    FROM chains c JOIN links l ON l.account_id = c.account_id AND l.refid_foundings = c.refid
    GROUP BY l.account_id, l.refid
)
SELECT account_id, refid, max(step) AS depth, min(origin).refid AS origin_refid, min(origin).time AS origin_time
FROM chains
GROUP BY account_id, refid
