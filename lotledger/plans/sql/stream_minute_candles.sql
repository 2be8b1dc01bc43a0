SELECT pair, epoch(date_trunc('minute', time))::BIGINT AS "timestamp", first(price ORDER BY time, id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY time, id) AS close,
       sum(volume)::DECIMAL(32, 10) AS volume, count(*) AS trades
FROM (SELECT DISTINCT * FROM market_ticks)
GROUP BY ALL
