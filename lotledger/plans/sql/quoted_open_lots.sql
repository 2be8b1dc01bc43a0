WITH latest AS (SELECT pair, last(price ORDER BY time, id) AS quote FROM market_ticks GROUP BY pair),
quotes AS (
    SELECT asset, if(pair IS NULL, 1.0, quote)::DECIMAL(18, 10) AS price FROM asset_pairs LEFT JOIN latest USING (pair)
)
SELECT account_id, asset, time, refid, remaining, coalesce(p.price, 0) AS lot_price, quotes.price
FROM ${lot_balances} l LEFT JOIN ${price_book} p USING (account_id, asset, time) LEFT JOIN quotes USING (asset)
WHERE remaining > 0 AND asset != 'ZEUR'
