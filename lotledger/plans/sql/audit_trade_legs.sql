WITH legs AS (SELECT * FROM ${legs} l SEMI JOIN ${trade_transactions} t USING (account_id, refid))
SELECT account_id, refid, b.time AS time_buy, s.time AS time_sell,
       nullif(CASE WHEN s.fee > 0 THEN b.fee ELSE s.fee END, 0) AS lost_fee,
       CASE WHEN lost_fee IS NULL THEN NULL WHEN s.fee > 0 THEN b.asset ELSE s.asset END AS lost_fee_on
FROM legs b JOIN legs s USING (account_id, refid)
WHERE NOT b.is_sell AND s.is_sell AND (b.time != s.time OR lost_fee IS NOT NULL)
