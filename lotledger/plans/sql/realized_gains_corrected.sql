SELECT account_id, asset_sell, fsum(proceeds - sale_fee) AS buy_cost, fsum(sale_fee) AS buy_fee_cost,
       fsum(basis + lot_fee) AS sell_cost, fsum(lot_fee) AS sell_fee_cost, sell_time, buy_time,
       fsum(net_gain) AS gain, fsum(net_gain) - max(r.gain) AS gain_change
FROM ${disposal_gains} d JOIN ${realized_gains} r USING (account_id, asset_sell)
GROUP BY account_id, asset_sell, sell_time, buy_time
