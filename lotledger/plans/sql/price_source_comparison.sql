WITH quotes AS (
    SELECT account_id, asset, time, 'ticks' AS source, price AS quote FROM ${ledger_prices_from_ticks}
    UNION
    SELECT account_id, asset, time, 'candles', price FROM ${ledger_prices_from_candles}
)
SELECT asset, source, count(*) AS stored, count(quote) AS compared,
       avg(abs(quote - price) / price) AS mean_deviation, max(abs(quote - price) / price) AS max_deviation,
       count(*) FILTER (abs(quote - price)::DECIMAL(30, 10) * 100 > price) AS far
FROM (SELECT *, unnest(['ticks', 'candles']) AS source FROM ${price_book} WHERE price > 0) p
LEFT JOIN quotes USING (account_id, asset, time, source)
GROUP BY ALL
