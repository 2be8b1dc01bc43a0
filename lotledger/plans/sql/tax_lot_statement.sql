WITH lines AS (
    SELECT r.account_id, r.refid, refid_foundings, quantity, time_founding,
           if(r.time > time_founding + INTERVAL 365 DAY, 'long', 'short') AS term, sell_cost,
           fee_sell::DOUBLE * fee_price_sell * quantity / lot.amount_buy AS fee_of_units
    FROM ${cost_report} r
    JOIN ${trade_transactions} lot ON lot.account_id = r.account_id AND lot.refid = r.refid_foundings
    UNION ALL BY NAME
    SELECT account_id, refid, shortfall AS quantity, 'unfunded' AS term FROM ${audit_shortfall}
)
SELECT *, proceeds - basis - fees AS gain
FROM (
    SELECT account_id, year(time)::INT AS tax_year, refid, refid_foundings, asset_sell, quantity,
           time_founding AS acquired_at, time AS sold_at, term, proceeds * quantity / quantity_sold AS proceeds,
           coalesce(sell_cost, 0) AS basis, sale_fee * quantity / quantity_sold + coalesce(fee_of_units, 0) AS fees
    FROM lines JOIN ${disposal_gains} d USING (account_id, refid)
)
