WITH answers AS (
    SELECT r.pair, since, response_id, price, time AS tick_time
    FROM tick_responses r JOIN ${tick_response_import} t USING (response_id)
    QUALIFY row_number() OVER (PARTITION BY r.pair, since ORDER BY fetched_at, response_id, time, position) = 1
),
tries AS (
    SELECT pair, since, count(*) AS attempts,
           count(*) FILTER (response_id NOT IN (SELECT response_id FROM ${tick_response_import})) AS failures
    FROM tick_responses
    GROUP BY pair, since
)
SELECT * FROM tries LEFT JOIN answers USING (pair, since)
