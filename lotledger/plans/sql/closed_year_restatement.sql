WITH years AS (
    SELECT unnest(generate_series(min(year(time)), max(year(time))))::INT AS tax_year FROM ${trade_transactions}
),
revised AS ${ledger_upsert},
afterwards AS (WITH ledger_entries AS (SELECT * FROM revised) SELECT * FROM ${open_lots_of_years})
SELECT tax_year, account_id, refid, coalesce(a.asset, b.asset) AS asset, coalesce(a.time, b.time) AS time,
       coalesce(b.remaining, 0) AS old_remaining, coalesce(a.remaining, 0) AS remaining,
       CASE WHEN b.remaining IS NULL THEN 'added'
            WHEN a.remaining IS NULL THEN 'removed'
            WHEN (a.asset, a.time, a.remaining) = (b.asset, b.time, b.remaining) THEN 'kept'
            ELSE 'changed'
       END AS status
FROM ${open_lots_of_years} b FULL JOIN afterwards a USING (tax_year, account_id, refid)
