WITH RECURSIVE years AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY tax_year) AS seq FROM ${annual_tax_statement}
),
carried AS (
    SELECT account_id, seq, 0::DOUBLE AS loss_in FROM years WHERE seq = 1
    UNION ALL
    SELECT account_id, seq + 1, greatest(0, loss_in - net_gain) FROM carried JOIN years USING (account_id, seq)
)
SELECT account_id, tax_year, net_gain, loss_in, greatest(0, net_gain - loss_in) AS taxable_gain,
       greatest(0, loss_in - net_gain) AS loss_out
FROM carried JOIN years USING (account_id, seq)
