WITH entries AS MATERIALIZED (
    SELECT *, row_number() OVER () AS entry_no,
           (balance - coalesce(amount, 0) + coalesce(fee, 0))::DECIMAL(32, 10) AS opening,
           max(time) OVER (
               PARTITION BY account_id, asset ORDER BY time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
           ) AS previous_time
    FROM ${legs}
    WHERE time IS NOT NULL AND asset IS NOT NULL AND balance IS NOT NULL
)
SELECT account_id, asset, txid, time, balance, opening, previous_time
FROM entries e
WHERE NOT (previous_time IS NULL AND opening = 0) AND NOT EXISTS (
    SELECT 1 FROM entries o
    WHERE o.account_id = e.account_id AND o.asset = e.asset AND o.balance = e.opening
      AND o.entry_no != e.entry_no AND o.time IN (e.time, e.previous_time)
)
