SELECT account_id, asset, time, min(price) AS price, min(time_nearest) AS time_nearest
FROM stored_prices s
WHERE asset IS NOT NULL AND time IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT s.price) = 1
