SELECT account_id, asset, date_trunc('month', time)::DATE AS month_start, count(*) AS rewards,
       count(*) - count(price) AS unpriced, coalesce(sum(amount), 0)::DECIMAL(32, 10) AS amount,
       coalesce(sum(reward_price), 0) AS income
FROM ${staking_rewards}
WHERE time IS NOT NULL
GROUP BY ALL
