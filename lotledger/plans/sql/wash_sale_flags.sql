SELECT d.account_id, d.refid, d.asset_sell, d.time, net_gain, count(*) AS repurchases,
       sum(amount_buy)::DECIMAL(32, 10) AS repurchased,
       -net_gain * least(1, repurchased / quantity_sold) AS affected_loss
FROM ${disposal_gains} d
JOIN ${trade_transactions} t
    ON t.account_id = d.account_id AND t.asset_buy = d.asset_sell AND t.refid != d.refid
    AND t.time BETWEEN d.time - INTERVAL 30 DAY AND d.time + INTERVAL 30 DAY
ANTI JOIN ${fifo_allocations} a ON a.account_id = d.account_id AND a.refid = d.refid AND a.refid_foundings = t.refid
WHERE round(net_gain, 10) < -0.005 AND t.asset_sell IS NOT NULL AND amount_buy > 0
GROUP BY d.account_id, d.refid, d.asset_sell, d.time, net_gain, quantity_sold
