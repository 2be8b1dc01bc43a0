WITH stored_prices AS ${ledger_prices_from_ticks}
SELECT * FROM ${realized_gains}
