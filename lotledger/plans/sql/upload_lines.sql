-- Each line of each uploaded file as a list of fields, beside the names in its file's header.
WITH files AS (
    SELECT export_id, account_id, 'ledger' AS kind, ledger_csv AS content FROM export_files
    UNION ALL
    SELECT export_id, account_id, 'prices', prices_csv FROM export_files
),
split AS (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines FROM files),
numbered AS (
    SELECT export_id, account_id, kind, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM split
    WHERE content != ''
),
parsed AS (
    SELECT *, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM numbered
)
SELECT *, first(fields) OVER (PARTITION BY export_id, kind ORDER BY line_no) AS names FROM parsed
