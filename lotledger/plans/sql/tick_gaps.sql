WITH gaps AS (
    SELECT pair, lag(time) OVER (PARTITION BY pair ORDER BY time) AS gap_start, time AS gap_end
    FROM market_ticks
    QUALIFY gap_end > gap_start + INTERVAL 6 HOUR
),
entries AS (SELECT DISTINCT account_id, refid, time, asset, pair FROM ledger_entries JOIN asset_pairs USING (asset))
SELECT g.*, count(account_id) AS entries, count(DISTINCT account_id) AS accounts
FROM gaps g
LEFT JOIN entries e ON e.pair = g.pair AND date_trunc('minute', time) > gap_start
    AND date_trunc('minute', time) <= gap_end
GROUP BY ALL
