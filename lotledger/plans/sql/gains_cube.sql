SELECT CASE grouping(tax_year, asset_sell) WHEN 0 THEN 'year_asset' WHEN 1 THEN 'year' WHEN 2 THEN 'asset'
       ELSE 'total' END AS level,
       tax_year, asset_sell, count(*) AS disposals, count(DISTINCT account_id) AS accounts,
       sum(proceeds) AS proceeds, sum(net_gain) AS net_gain
FROM (SELECT *, year(time)::INT AS tax_year FROM ${disposal_gains})
GROUP BY CUBE (tax_year, asset_sell)
HAVING count(*) > 0
