SELECT account_id, year(t.time)::INT AS tax_year, t.fee_on, count(*) AS transactions,
       sum(fee)::DECIMAL(32, 10) AS fee_total, coalesce(sum(p.fee_value), 0) AS fee_value,
       count(*) - count(fee_price) AS unpriced, max(fee_pct) AS max_fee_pct
FROM ${trade_transactions} t JOIN ${priced_transactions} p USING (account_id, refid)
WHERE fee != 0
GROUP BY ALL
