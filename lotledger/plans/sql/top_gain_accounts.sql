SELECT tax_year, row_number() OVER (PARTITION BY tax_year ORDER BY round(net_gain, 2) DESC,
       account_id)::INT AS position,
       account_id, disposals, net_gain
FROM ${yearly_results}
QUALIFY position <= 10
