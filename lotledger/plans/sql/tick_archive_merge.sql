SELECT pair, price, volume, time, buy_sell, market_limit, misc, id, response_id
FROM (SELECT * FROM market_ticks UNION ALL BY NAME SELECT * FROM ${tick_response_import})
QUALIFY row_number() OVER (PARTITION BY pair, id ORDER BY response_id NULLS FIRST, position) = 1
