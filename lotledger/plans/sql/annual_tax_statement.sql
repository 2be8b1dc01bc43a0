SELECT account_id, year(time)::INT AS tax_year, count(asset_sell) AS disposals, coalesce(sum(proceeds), 0) AS proceeds,
       coalesce(sum(net_gain) FILTER (net_gain > 0), 0) AS gains,
       coalesce(-sum(net_gain) FILTER (net_gain < 0), 0) AS losses,
       gains - losses AS net_gain, count(asset) AS rewards, coalesce(sum(reward_price), 0) AS staking_income
FROM (SELECT * FROM ${disposal_gains} UNION ALL BY NAME SELECT * FROM ${staking_rewards})
WHERE time IS NOT NULL
GROUP BY account_id, tax_year
