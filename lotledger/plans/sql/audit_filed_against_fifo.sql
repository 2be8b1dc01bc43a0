WITH claimed AS (
    SELECT account_id, refid, refid_foundings, sum(quantity) AS quantity
    FROM filed_allocations
    WHERE refid IS NOT NULL AND refid_foundings IS NOT NULL
    GROUP BY ALL
),
due AS (SELECT * FROM ${fifo_allocations} a SEMI JOIN filed_allocations USING (account_id, refid))
SELECT account_id, refid, refid_foundings, coalesce(claimed.quantity, 0)::DECIMAL(32, 10) AS filed,
       coalesce(due.quantity, 0)::DECIMAL(22, 10) AS expected, (filed - expected)::DECIMAL(32, 10) AS difference
FROM claimed FULL JOIN due USING (account_id, refid, refid_foundings)
WHERE difference != 0
