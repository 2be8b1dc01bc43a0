WITH entries AS (
    SELECT DISTINCT account_id, refid, time, asset, epoch(date_trunc('minute', time))::BIGINT AS asked
    FROM ledger_entries
),
bars AS (SELECT asset, "timestamp" AS bar, close FROM ${candle_import}),
matched AS (
    SELECT e.*, b.bar IS NULL OR coalesce(a.bar - asked < asked - b.bar, false) AS later_wins,
           if(later_wins, a.close, b.close) AS price,
           if(e.asset = 'ZEUR', time, make_timestamp(if(later_wins, a.bar, b.bar) * 1000000)) AS time_nearest
    FROM entries e
    ASOF LEFT JOIN bars b ON e.asset = b.asset AND asked >= b.bar
    ASOF LEFT JOIN bars a ON e.asset = a.asset AND asked <= a.bar
)
SELECT account_id, refid, time, asset, price, (epoch_us(time) - epoch_us(time_nearest)) // 1000000 AS time_delta,
       time_nearest
FROM matched
