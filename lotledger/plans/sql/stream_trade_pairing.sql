SELECT * FROM ${trade_transactions}
