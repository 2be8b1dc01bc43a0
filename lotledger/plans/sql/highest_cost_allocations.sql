WITH moves AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, asset ORDER BY price DESC NULLS LAST, seq) AS rank
    FROM ${asset_movements} m LEFT JOIN ${price_book} p USING (account_id, asset, time)
)
SELECT a.*, l.price AS lot_price
FROM ${best_rank_first_of_moves} a
JOIN moves l ON l.account_id = a.account_id AND l.refid = a.refid_foundings AND l.side = 'lot'
