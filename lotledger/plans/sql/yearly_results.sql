SELECT account_id, year(time)::INT AS tax_year, count(*) AS disposals, fsum(net_gain) AS net_gain
FROM ${disposal_gains}
GROUP BY ALL
