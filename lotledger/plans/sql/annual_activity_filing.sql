WITH trades AS ${trade_transactions},
moves AS (
    SELECT account_id, time, asset_buy AS asset, amount_buy AS size, -amount_sell AS euros,
           CASE WHEN asset_sell IN ('ZEUR', 'EUR.HOLD') THEN 'bought'
                WHEN asset_sell IS NOT NULL THEN 'swapped_in'
                ELSE 'received'
           END AS category
    FROM trades
    UNION ALL
    SELECT account_id, time, asset_sell, -amount_sell, amount_buy,
           if(asset_buy IN ('ZEUR', 'EUR.HOLD'), 'sold', 'swapped_out')
    FROM trades
    UNION ALL
    SELECT account_id, time, asset, quantity, NULL, 'sent' FROM ${outflows}
),
valued AS (
    SELECT *, if(category IN ('bought', 'sold'), euros::DOUBLE, size::DOUBLE * price::DOUBLE) AS worth
    FROM moves LEFT JOIN ${price_book} USING (account_id, asset, time)
    WHERE size > 0 AND asset NOT IN ('ZEUR', 'EUR.HOLD')
)
SELECT account_id, year(time)::INT AS tax_year, asset, category, count(*) AS movements,
       sum(size)::DECIMAL(32, 10) AS units, coalesce(sum(worth), 0) AS gross_value, count(*) - count(worth) AS unvalued
FROM valued
GROUP BY ALL
