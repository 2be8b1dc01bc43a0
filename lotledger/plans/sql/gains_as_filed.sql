WITH sold AS ${disposal_gains},
possible AS (
    SELECT d.account_id, d.refid, d.time, quantity_sold, f.quantity, lot.refid AS lot_refid, lot.time AS lot_time,
           lot.quantity AS lot_size, price
    FROM sold d
    JOIN filed_allocations f ON f.account_id = d.account_id AND f.refid = d.refid
    JOIN ${movements} lot ON lot.account_id = d.account_id AND lot.refid = refid_foundings AND side = 'lot'
    LEFT JOIN ${price_book} p ON p.account_id = d.account_id AND p.asset = lot.asset AND p.time = lot.time
    WHERE lot.asset = asset_sell AND lot.time < d.time AND f.quantity > 0
      AND f.quantity <= least(quantity_sold, lot.quantity)
),
within_sale AS (
    SELECT * FROM possible
    QUALIFY quantity_sold >= sum(quantity) OVER (
        PARTITION BY account_id, refid ORDER BY lot_time, lot_refid, quantity ROWS UNBOUNDED PRECEDING)
),
within_lot AS (
    SELECT * FROM within_sale
    QUALIFY lot_size >= sum(quantity) OVER (
        PARTITION BY account_id, lot_refid ORDER BY time, refid, quantity ROWS UNBOUNDED PRECEDING)
),
granted AS (
    SELECT account_id, refid, count(*) AS accepted, sum(quantity::DOUBLE * price) AS claimed
    FROM within_lot GROUP BY ALL
),
filed AS (SELECT account_id, refid, count(refid_foundings) AS claims FROM filed_allocations GROUP BY ALL)
SELECT account_id, year(time)::INT AS tax_year, count(*) AS disposals, sum(claims)::BIGINT AS claims,
       sum(claims - coalesce(accepted, 0))::BIGINT AS refused, sum(coalesce(claimed, 0)) AS basis_filed,
       sum(basis) AS basis_fifo, sum(basis - coalesce(claimed, 0)) AS gain_change
FROM sold JOIN filed USING (account_id, refid) LEFT JOIN granted USING (account_id, refid)
GROUP BY ALL
