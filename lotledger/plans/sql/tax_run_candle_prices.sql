WITH stored_prices AS ${ledger_prices_from_candles}
SELECT * FROM ${realized_gains}
