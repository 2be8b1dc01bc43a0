WITH conflicts AS (
    SELECT account_id, asset, time, count(DISTINCT price) AS prices, min(price) AS low, max(price) AS high
    FROM stored_prices
    WHERE asset IS NOT NULL AND time IS NOT NULL
    GROUP BY ALL
    HAVING prices > 1
)
SELECT c.*, count(*) FILTER (asset IN (asset_buy, fee_on)) AS transactions
FROM conflicts c LEFT JOIN ${trade_transactions} t USING (account_id, time)
GROUP BY ALL
