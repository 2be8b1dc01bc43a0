SELECT pair, epoch(date_trunc('minute', time))::BIGINT AS minute_epoch, id, time, price
FROM market_ticks
QUALIFY row_number() OVER (PARTITION BY pair, minute_epoch ORDER BY time, id) = 1
