SELECT export_id, line_no, account_id, cell['refid'] AS refid, TRY_CAST(cell['time'] AS TIMESTAMP) AS time,
       cell['asset'] AS asset, TRY_CAST(cell['price'] AS DECIMAL(18, 10)) AS price,
       TRY_CAST(cell['time_delta'] AS BIGINT) AS time_delta, TRY_CAST(cell['time_nearest'] AS TIMESTAMP) AS time_nearest
FROM ${usable_upload_lines}
WHERE kind = 'prices'
