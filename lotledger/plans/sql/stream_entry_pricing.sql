SELECT DISTINCT account_id, asset, time, if(timely, price, NULL) AS price,
       if(timely, time_nearest, NULL) AS time_nearest
FROM (
    SELECT *, time_nearest < date_trunc('minute', time) + INTERVAL 10 MINUTE AS timely FROM ${ledger_prices_from_ticks}
)
WHERE asset IS NOT NULL AND time IS NOT NULL
