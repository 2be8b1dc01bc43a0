SELECT account_id, asset, count(*) AS entries, asset LIKE '%.S' AS staked,
       CASE WHEN p.asset IS NULL THEN 'unmapped' WHEN pair IS NULL THEN 'fiat' ELSE 'market' END AS pricing, pair
FROM ${ledger_load} e LEFT JOIN asset_pairs p USING (asset)
WHERE asset IS NOT NULL
GROUP BY ALL
