SELECT f.account_id, refid_foundings, count(*) AS claims, coalesce(sum(quantity), 0)::DECIMAL(32, 10) AS used,
       amount_buy,
       if(amount_buy IS NULL, 'unknown_lot', 'overdrawn') AS reason
FROM filed_allocations f LEFT JOIN ${trade_transactions} t ON t.account_id = f.account_id AND t.refid = refid_foundings
WHERE refid_foundings IS NOT NULL
GROUP BY f.account_id, refid_foundings, amount_buy
HAVING amount_buy IS NULL OR used > amount_buy
