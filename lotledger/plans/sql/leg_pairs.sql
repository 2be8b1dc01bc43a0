WITH legs AS ${legs}
SELECT b.account_id, b.refid, b.time,
       b.txid AS txid_buy, b.asset AS asset_buy, b.amount AS amount_buy, b.fee AS fee_buy,
       s.txid AS txid_sell, s.asset AS asset_sell, s.amount AS amount_sell, s.fee AS fee_sell
FROM legs b LEFT JOIN (SELECT * FROM legs WHERE is_sell) s USING (account_id, refid)
WHERE NOT b.is_sell AND b.refid IS NOT NULL
