SELECT account_id, asset, refid, time, 'disposal' AS side, -amount AS quantity
FROM ${legs}
WHERE refid IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY account_id, refid) = 1 AND is_sell AND time IS NOT NULL AND asset IS NOT NULL
