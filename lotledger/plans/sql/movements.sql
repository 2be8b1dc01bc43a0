WITH t AS ${trade_transactions}
SELECT account_id, asset_buy AS asset, refid, time, 'lot' AS side, amount_buy AS quantity FROM t WHERE amount_buy > 0
UNION ALL
SELECT account_id, asset_sell, refid, time, 'disposal', -amount_sell FROM t WHERE asset_sell IS NOT NULL
