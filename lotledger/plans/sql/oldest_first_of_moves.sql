-- Needs a table `moves` in the layout of movements.
WITH bought AS (
    SELECT *, sum(if(side = 'lot', quantity, 0)) OVER book AS acquired, lag(held, 1, 0) OVER book AS held_before
    FROM ${stock_of_moves}
    WINDOW book AS (PARTITION BY account_id, asset ORDER BY seq)
),
lots AS (SELECT *, acquired - quantity AS low, acquired AS high FROM bought WHERE side = 'lot'),
sales AS (SELECT *, acquired - held_before AS low, acquired - held AS high FROM bought WHERE held < held_before)
SELECT s.account_id, s.asset, s.refid, l.refid AS refid_foundings,
       (least(s.high, l.high) - greatest(s.low, l.low))::DECIMAL(22, 10) AS quantity, s.time, l.time AS time_founding
FROM sales s JOIN lots l ON s.account_id = l.account_id AND s.asset = l.asset AND s.low < l.high AND l.low < s.high
