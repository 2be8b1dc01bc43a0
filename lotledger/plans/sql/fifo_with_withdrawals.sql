WITH outflows AS ${outflows},
moves AS (SELECT * FROM ${movements} UNION ALL SELECT * FROM outflows)
SELECT a.*, CASE WHEN o.side IS NULL THEN 'sale' ELSE 'outflow' END AS kind
FROM ${oldest_first_of_moves} a LEFT JOIN outflows o USING (account_id, refid)
