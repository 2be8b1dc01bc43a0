SELECT account_id, asset, sum(coalesce(amount, 0) - coalesce(fee, 0))::DECIMAL(32, 10) AS holding,
       count(*) AS entries, max(time) AS last_time
FROM ${legs}
WHERE asset IS NOT NULL
GROUP BY ALL
