-- Needs a table `moves` in the layout of asset_movements, whose lots have a `rank`.
-- For every lot, follow the stock of the lots ranked up to it. What that funds beyond the better lots is its share.
WITH summed AS (
    SELECT m.account_id, m.asset, m.seq, m.refid, m.time, m.side, m.quantity,
           l.rank, l.refid AS refid_foundings, l.time AS time_founding,
           coalesce(sum(if(m.side = 'lot', m.quantity, -m.quantity)) OVER (
               PARTITION BY m.account_id, m.asset, l.rank ORDER BY m.seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS net
    FROM moves m JOIN moves l USING (account_id, asset)
    WHERE l.side = 'lot' AND (m.side = 'disposal' OR m.rank <= l.rank)
),
covered AS (
    SELECT *, least(quantity, net - min(net) OVER (PARTITION BY account_id, asset, rank ORDER BY seq)) AS funded
    FROM summed
),
shares AS (
    SELECT *, funded - lag(funded, 1, 0) OVER (PARTITION BY account_id, asset, seq ORDER BY rank) AS taken
    FROM covered
    WHERE side = 'disposal'
)
SELECT account_id, asset, refid, refid_foundings, taken::DECIMAL(22, 10) AS quantity, time, time_founding
FROM shares
WHERE taken > 0
