SELECT pair, id, time, price, quantile_disc(price, 0.5) OVER around AS median_price
FROM (SELECT DISTINCT * FROM market_ticks)
WINDOW around AS (PARTITION BY pair ORDER BY time, id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around = 11
    AND price NOT BETWEEN 0.8 * median_price::DECIMAL(30, 10) AND 1.25 * median_price::DECIMAL(30, 10)
