SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY refid, refid_foundings) AS row_no,
       refid, refid_foundings, time, asset_buy, asset_sell, quantity, buy_cost, sell_cost
FROM ${cost_report}
