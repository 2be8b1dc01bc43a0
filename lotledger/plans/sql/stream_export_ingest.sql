SELECT DISTINCT * EXCLUDE (export_id, line_no) FROM ${ledger_csv_import}
