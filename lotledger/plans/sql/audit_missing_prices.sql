SELECT account_id, refid, time, asset,
       CASE WHEN time IS NULL THEN 'no_time' WHEN p.asset IS NULL THEN 'unmapped_asset' ELSE 'no_tick' END AS reason
FROM ${ledger_prices_from_ticks} e LEFT JOIN asset_pairs p USING (asset)
WHERE price IS NULL
