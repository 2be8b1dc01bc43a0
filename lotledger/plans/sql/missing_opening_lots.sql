-- The lot has to lift the lowest point of the book's plain running sum to zero.
WITH running AS (
    SELECT *, sum(if(side = 'lot', quantity, -quantity)) OVER book AS net, lag(held, 1, 0) OVER book AS held_before
    FROM ${asset_movements}
    WINDOW book AS (PARTITION BY account_id, asset ORDER BY seq)
)
SELECT account_id, asset, (-min(net))::DECIMAL(32, 10) AS quantity, min(time) FILTER (net < 0) AS needed_before,
       count(*) FILTER (side = 'disposal' AND quantity > held_before) AS disposals
FROM running
GROUP BY account_id, asset
HAVING min(net) < 0
