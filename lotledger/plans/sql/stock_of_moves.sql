-- Needs a table `moves` in the layout of movements.
WITH summed AS (
    SELECT *, row_number() OVER book AS seq, sum(if(side = 'lot', quantity, -quantity)) OVER book AS net
    FROM moves
    WINDOW book AS (PARTITION BY account_id, asset ORDER BY time, side = 'lot', refid ROWS UNBOUNDED PRECEDING)
)
SELECT account_id, asset, seq, refid, time, side, quantity,
       (net - least(0, min(net) OVER (PARTITION BY account_id, asset ORDER BY seq)))::DECIMAL(32, 10) AS held
FROM summed
