SELECT * FROM ${priced_transactions}
