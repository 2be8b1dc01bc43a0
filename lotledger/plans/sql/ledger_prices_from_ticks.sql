WITH entries AS (
    SELECT DISTINCT account_id, refid, time, asset, pair,
           p.asset IS NOT NULL AND pair IS NULL AND time IS NOT NULL AS at_par
    FROM ledger_entries e LEFT JOIN asset_pairs p USING (asset)
),
quotes AS (SELECT pair, time AS quoted_at, arg_min(price, id) AS quote FROM market_ticks GROUP BY ALL),
matched AS (
    SELECT e.*, if(at_par, 1.0, quote)::DECIMAL(18, 10) AS price, if(at_par, time, quoted_at) AS time_nearest
    FROM entries e ASOF LEFT JOIN quotes q ON e.pair = q.pair AND date_trunc('minute', e.time) <= q.quoted_at
)
SELECT account_id, refid, time, asset, price, (epoch_us(time) - epoch_us(time_nearest)) // 1000000 AS time_delta,
       time_nearest
FROM matched
