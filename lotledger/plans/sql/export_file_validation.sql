WITH files AS (
    SELECT export_id, account_id, 'ledger' AS kind,
           ['txid', 'refid', 'time', 'type', 'subtype', 'aclass', 'asset', 'amount', 'fee', 'balance'] AS required
    FROM export_files
    UNION ALL
    SELECT export_id, account_id, 'prices', ['refid', 'time', 'asset', 'price', 'time_delta', 'time_nearest']
    FROM export_files
),
contents AS (
    SELECT export_id, kind, names, count(*) FILTER (line_no > 1 AND line != '') AS lines
    FROM ${upload_lines} GROUP BY ALL
),
usable AS (SELECT export_id, kind, count(*) AS good FROM ${usable_upload_lines} GROUP BY ALL)
SELECT export_id, kind, account_id,
       CASE WHEN names IS NULL THEN 'missing' WHEN list_has_all(names, required) THEN 'ok'
           ELSE 'bad_header' END AS status,
       CASE WHEN status = 'bad_header' THEN
           array_to_string([name FOR name IN list_sort(required) IF NOT list_contains(names, name)], ',')
       END AS missing_columns,
       coalesce(good, 0) AS good_lines, if(status = 'ok', lines - good_lines, 0) AS bad_lines
FROM files LEFT JOIN contents USING (export_id, kind) LEFT JOIN usable USING (export_id, kind)
