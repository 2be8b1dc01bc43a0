SELECT account_id, refid, time, asset_buy, amount_buy, asset_sell, amount_sell,
       CASE WHEN fee_sell > 0 THEN asset_sell ELSE asset_buy END AS fee_on,
       CASE WHEN fee_sell > 0 THEN fee_sell ELSE fee_buy END AS fee,
       CASE WHEN fee_sell > 0 THEN -100 * fee_sell::DOUBLE / nullif(fee_sell + amount_sell, 0)
            ELSE 100 * fee_buy::DOUBLE / nullif(fee_buy + amount_buy, 0)
       END AS fee_pct
FROM ${leg_pairs} p ANTI JOIN ${rejected_refids} r USING (account_id, refid)
