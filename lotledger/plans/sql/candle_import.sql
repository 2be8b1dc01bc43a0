WITH typed AS (
    SELECT path, line, string_split(line, ',') AS f, TRY_CAST(f[1] AS BIGINT) AS "timestamp",
           TRY_CAST(f[2] AS DECIMAL(18, 10)) AS open, TRY_CAST(f[3] AS DECIMAL(18, 10)) AS high,
           TRY_CAST(f[4] AS DECIMAL(18, 10)) AS low, TRY_CAST(f[5] AS DECIMAL(18, 10)) AS close,
           TRY_CAST(f[6] AS DECIMAL(22, 10)) AS volume, TRY_CAST(f[7] AS BIGINT) AS trades
    FROM candle_lines
    WHERE regexp_full_match(line, '\d{1,10}(,-?\d+(\.\d{1,10}0*)?){5},\d+')
),
kept AS (
    SELECT * FROM typed
    WHERE open + high + low + close + volume IS NOT NULL AND trades IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY path, "timestamp" ORDER BY trades DESC, line DESC) = 1
)
SELECT asset, "timestamp", open, high, low, close, volume, trades
FROM kept JOIN candle_sources USING (path)
WHERE asset != 'ZEUR'
UNION ALL
SELECT 'ZEUR', 1000, 1.0, 1.0, 1.0, 1.0, 1.0, 1
