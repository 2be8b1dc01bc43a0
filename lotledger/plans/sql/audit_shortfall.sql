SELECT account_id, refid, m.asset, m.time, m.quantity AS quantity_sold,
       coalesce(sum(a.quantity), 0)::DECIMAL(22, 10) AS funded, (quantity_sold - funded)::DECIMAL(22, 10) AS shortfall,
       if(funded = 0, 'unfunded', 'partial') AS status
FROM ${movements} m LEFT JOIN ${fifo_allocations} a USING (account_id, refid)
WHERE side = 'disposal'
GROUP BY account_id, refid, m.asset, m.time, m.quantity
HAVING shortfall > 0
