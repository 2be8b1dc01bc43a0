-- The lots left at the end of each of the `years`.
SELECT tax_year, l.account_id, l.refid, l.asset, l.time,
       (l.quantity - coalesce(sum(a.quantity) FILTER (year(a.time) <= tax_year), 0))::DECIMAL(22, 10) AS remaining
FROM ${movements} l
JOIN years ON year(l.time) <= tax_year
LEFT JOIN ${fifo_allocations} a ON a.account_id = l.account_id AND a.refid_foundings = l.refid
WHERE side = 'lot'
GROUP BY tax_year, l.account_id, l.refid, l.asset, l.time, l.quantity
HAVING remaining > 0
