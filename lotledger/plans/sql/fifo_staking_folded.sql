WITH folded AS (
    SELECT * REPLACE (CASE WHEN asset LIKE '%.S' THEN asset[:-3] ELSE asset END AS asset)
    FROM ledger_entries
    WHERE NOT coalesce(type = 'transfer' AND subtype IN ('stake', 'unstake'), false)
)
SELECT * FROM (WITH ledger_entries AS (SELECT * FROM folded) SELECT * FROM ${fifo_allocations})
