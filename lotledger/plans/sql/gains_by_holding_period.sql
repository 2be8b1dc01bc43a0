WITH pieces AS (
    SELECT account_id, refid, if(time > time_founding + INTERVAL 365 DAY, 'long', 'short') AS term, quantity,
           coalesce(sell_cost, 0) AS cost
    FROM ${cost_report}
    WHERE quantity IS NOT NULL
    UNION ALL
    SELECT account_id, refid, 'unfunded', shortfall, 0 FROM ${audit_shortfall}
)
SELECT account_id, year(time)::INT AS tax_year, term, count(*) AS pieces,
       sum(d.proceeds * quantity / quantity_sold) AS proceeds, sum(cost) AS basis,
       sum(d.proceeds * quantity / quantity_sold - cost) AS gain
FROM pieces JOIN ${disposal_gains} d USING (account_id, refid)
GROUP BY ALL
