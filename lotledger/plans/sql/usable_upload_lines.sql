-- The lines under a complete header whose times and numbers are all well formed. `cell` maps names to text.
WITH cells AS (
    SELECT export_id, line_no, account_id, kind, unnest(names) AS name, unnest(fields) AS field
    FROM ${upload_lines}
    WHERE line_no > 1 AND len(fields) = len(names)
),
typed AS (
    SELECT *, if(name IN ('amount', 'fee', 'price', 'time_delta'), nullif(field, 'NaN'), field) AS text
    FROM cells
    WHERE kind = 'ledger' AND name IN ('txid', 'refid', 'time', 'type', 'subtype', 'aclass', 'asset', 'amount', 'fee',
        'balance')
       OR kind = 'prices' AND name IN ('refid', 'time', 'asset', 'price', 'time_delta', 'time_nearest')
)
SELECT export_id, line_no, account_id, kind, map(list(name), list(text)) AS cell
FROM typed
GROUP BY export_id, line_no, account_id, kind
HAVING count(*) = if(kind = 'ledger', 10, 6) AND bool_and(text IS NULL OR CASE
    WHEN name IN ('time', 'time_nearest') THEN
        regexp_full_match(text, '.{19}(\.\d{1,6})?')
        AND strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM text[:19]
    WHEN name IN ('amount', 'fee') THEN
        regexp_full_match(text, '-?\d+(\.\d{1,10}0*)?') AND TRY_CAST(text AS DECIMAL(22, 10)) IS NOT NULL
    WHEN name = 'price' THEN
        regexp_full_match(text, '-?\d+(\.\d{1,10}0*)?') AND TRY_CAST(text AS DECIMAL(18, 10)) IS NOT NULL
    WHEN name = 'time_delta' THEN regexp_full_match(text, '-?\d+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
    ELSE true END)
