WITH traded AS (
    SELECT asset, make_timestamp("timestamp" * 1000000)::DATE AS day, first(open ORDER BY "timestamp") AS open,
           max(high) AS high, min(low) AS low, last(close ORDER BY "timestamp") AS close,
           sum(volume)::DECIMAL(32, 10) AS volume, sum(trades)::BIGINT AS trades, count(*) AS candles
    FROM ${candle_import}
    WHERE asset != 'ZEUR'
    GROUP BY ALL
),
days AS (
    SELECT asset, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM traded GROUP BY asset
)
SELECT * FROM traded
UNION ALL
SELECT d.asset, d.day, close, close, close, close, 0, 0, 0
FROM days d ASOF JOIN traded t ON d.asset = t.asset AND d.day >= t.day
WHERE d.day != t.day
