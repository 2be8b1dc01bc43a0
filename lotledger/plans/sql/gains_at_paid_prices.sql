WITH paid AS (
    SELECT r.account_id, r.refid,
           sum(if(lot.asset_sell IN ('ZEUR', 'EUR.HOLD'), quantity / lot.amount_buy * -lot.amount_sell, sell_cost))
               AS cost
    FROM ${cost_report} r
    JOIN ${trade_transactions} lot ON lot.account_id = r.account_id AND lot.refid = r.refid_foundings
    GROUP BY ALL
)
SELECT account_id, year(time)::INT AS tax_year, count(*) AS disposals, sum(basis) AS basis_market,
       coalesce(sum(cost), 0) AS basis_paid, sum(proceeds - coalesce(cost, 0) - sale_fee - lot_fee) AS net_gain,
       sum(basis - coalesce(cost, 0)) AS gain_change
FROM ${disposal_gains} d LEFT JOIN paid USING (account_id, refid)
GROUP BY ALL
