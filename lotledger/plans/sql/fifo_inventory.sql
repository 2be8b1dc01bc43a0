SELECT t.*, refid_foundings, quantity, time_founding, -100 * quantity::DOUBLE / amount_sell AS quantity_pct
FROM ${trade_transactions} t LEFT JOIN ${fifo_allocations} a USING (account_id, refid)
