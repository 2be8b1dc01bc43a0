WITH trades AS (
    SELECT account_id, refid, time, if(asset_sell = 'ZEUR', 'buy', 'sell') AS side,
           if(side = 'buy', asset_buy, asset_sell) AS asset,
           if(side = 'buy', -amount_sell / amount_buy, amount_buy / -amount_sell) AS paid_price
    FROM ${trade_transactions}
    WHERE amount_buy > 0 AND 'ZEUR' IN (asset_buy, asset_sell) AND asset_buy != asset_sell
)
SELECT account_id, refid, asset, side, paid_price, count(id) AS ticks,
       sum(price::DOUBLE * volume) / nullif(sum(volume), 0) AS market_price,
       paid_price / nullif(market_price, 0) AS price_ratio
FROM trades t
JOIN asset_pairs p USING (asset)
LEFT JOIN (SELECT DISTINCT * FROM market_ticks) m
    ON m.pair = p.pair AND m.time BETWEEN t.time - INTERVAL 5 MINUTE AND t.time + INTERVAL 5 MINUTE
WHERE p.pair IS NOT NULL
GROUP BY account_id, refid, asset, side, paid_price
