WITH years AS (
    SELECT unnest(generate_series(min(year(time)), max(year(time))))::INT AS tax_year FROM ${trade_transactions}
)
SELECT * FROM ${open_lots_of_years}
