SELECT *, proceeds - sale_fee - basis - lot_fee AS net_gain
FROM (
    SELECT r.account_id, r.refid, r.time, r.asset_sell, -r.amount_sell AS quantity_sold,
           max(buy_cost - sell_cost_agg) AS gross_gain,
           coalesce(max(buy_cost), 0) AS proceeds, coalesce(max(buy_fee_cost), 0) AS sale_fee,
           coalesce(sum(sell_cost), 0) AS basis,
           coalesce(sum(fee_sell::DOUBLE * fee_price_sell * quantity / lot.amount_buy), 0) AS lot_fee
    FROM ${cost_report} r
    LEFT JOIN ${trade_transactions} lot ON lot.account_id = r.account_id AND lot.refid = r.refid_foundings
    WHERE r.asset_sell != 'ZEUR'
    GROUP BY ALL
)
