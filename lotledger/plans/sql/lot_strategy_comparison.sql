WITH newest AS (
    SELECT a.account_id, refid, sum(quantity::DOUBLE * price) AS cost
    FROM ${custom_matcher_lifo} a
    JOIN ${price_book} p ON p.account_id = a.account_id AND p.asset = a.asset AND p.time = a.time_founding
    GROUP BY ALL
),
highest AS (
    SELECT account_id, refid, sum(quantity::DOUBLE * lot_price) AS cost FROM ${highest_cost_allocations} GROUP BY ALL
)
SELECT account_id, year(d.time)::INT AS tax_year, sum(proceeds) AS proceeds, sum(d.basis) AS basis_fifo,
       coalesce(sum(newest.cost), 0) AS basis_lifo, coalesce(sum(highest.cost), 0) AS basis_highest,
       sum(average.basis) AS basis_average
FROM ${disposal_gains} d
JOIN ${average_cost_basis} average USING (account_id, refid)
LEFT JOIN newest USING (account_id, refid)
LEFT JOIN highest USING (account_id, refid)
GROUP BY ALL
