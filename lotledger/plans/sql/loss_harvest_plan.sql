WITH prefixes AS (
    SELECT account_id, asset, count(*) OVER oldest AS lots, sum(remaining) OVER oldest AS sold, price,
           sum(remaining * (price - lot_price)) OVER oldest AS result
    FROM ${quoted_open_lots}
    WINDOW oldest AS (PARTITION BY account_id, asset ORDER BY time, refid)
)
SELECT account_id, asset, lots, sold::DECIMAL(32, 10) AS quantity, price, result::DOUBLE AS gain
FROM prefixes
WHERE result < -0.005
QUALIFY row_number() OVER (PARTITION BY account_id, asset ORDER BY result, lots) = 1
