SELECT account_id, asset, time, price, time_nearest, if(price IS NULL, 'none', source) AS source
FROM (
    SELECT *, 1 AS choice, 'stored' AS source FROM ${price_book}
    UNION ALL BY NAME SELECT *, 2 AS choice, 'ticks' AS source FROM ${ledger_prices_from_ticks}
    UNION ALL BY NAME SELECT *, 3 AS choice, 'candles' AS source FROM ${ledger_prices_from_candles}
)
WHERE asset IS NOT NULL AND time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, asset, time ORDER BY price IS NULL, choice) = 1
