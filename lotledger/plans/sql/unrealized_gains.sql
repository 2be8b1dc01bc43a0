SELECT account_id, asset, count(*) AS lots, sum(remaining)::DECIMAL(32, 10) AS quantity,
       sum(remaining::DOUBLE * lot_price) AS basis, price, quantity::DOUBLE * price AS market_value,
       market_value - basis AS gain
FROM ${quoted_open_lots}
GROUP BY account_id, asset, price
