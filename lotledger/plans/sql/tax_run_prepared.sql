SELECT * FROM ${tax_run}
