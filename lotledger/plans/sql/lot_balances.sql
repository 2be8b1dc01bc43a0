SELECT l.account_id, l.refid, l.asset, l.time, l.quantity AS amount_buy,
       coalesce(sum(a.quantity), 0)::DECIMAL(22, 10) AS consumed,
       (l.quantity - coalesce(sum(a.quantity), 0))::DECIMAL(22, 10) AS remaining,
       count(a.refid) AS disposals,
       CASE WHEN sum(a.quantity) = l.quantity THEN max(a.time) END AS closed_at
FROM ${movements} l LEFT JOIN ${fifo_allocations} a ON a.account_id = l.account_id AND a.refid_foundings = l.refid
WHERE side = 'lot'
GROUP BY l.account_id, l.refid, l.asset, l.time, l.quantity
