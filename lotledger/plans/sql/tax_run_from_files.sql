WITH ledger_entries AS (SELECT * EXCLUDE (export_id, line_no) FROM ${ledger_csv_import}),
stored_prices AS ${stored_prices_csv_import}
SELECT * FROM ${realized_gains}
