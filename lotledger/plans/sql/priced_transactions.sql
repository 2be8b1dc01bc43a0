WITH prices AS ${price_book}
SELECT t.account_id, refid, t.time, asset_buy, asset_sell, fee_on,
       b.price AS price_buy, s.price AS price_sell, f.price AS fee_price,
       amount_buy::DOUBLE * b.price AS value_buy, -amount_sell::DOUBLE * s.price AS value_sell,
       fee::DOUBLE * f.price AS fee_value
FROM ${trade_transactions} t
LEFT JOIN prices b ON b.account_id = t.account_id AND b.time = t.time AND b.asset = asset_buy
LEFT JOIN prices s ON s.account_id = t.account_id AND s.time = t.time AND s.asset = asset_sell
LEFT JOIN prices f ON f.account_id = t.account_id AND f.time = t.time AND f.asset = fee_on
