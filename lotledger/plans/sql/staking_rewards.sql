SELECT *, coalesce(sum(reward_price) OVER (PARTITION BY account_id, asset), 0) AS reward_price_total
FROM (
    SELECT e.*, price, time_nearest, amount::DOUBLE * price AS reward_price
    FROM ${ledger_load} e LEFT JOIN ${price_book} p USING (account_id, asset, time)
    WHERE type = 'staking' AND asset LIKE '%.S'
)
