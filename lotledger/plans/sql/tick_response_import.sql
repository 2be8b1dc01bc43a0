WITH results AS (SELECT *, if(json_valid(body), body, NULL)::JSON -> 'result' AS result FROM tick_responses),
markets AS (
    SELECT *, result -> list_filter(json_keys(result), lambda name: name != 'last')[1] AS market
    FROM results
    WHERE json_type(result) = 'OBJECT' AND list_contains(json_keys(result), 'last')
),
listed AS (
    SELECT response_id, pair, unnest(range(json_array_length(market)::BIGINT))::INT AS position,
           unnest(market -> '$[*]') AS tick
    FROM markets
),
ticks AS (
    SELECT response_id, position, pair,
           TRY_CAST(tick ->> 0 AS DECIMAL(18, 10)) AS price, TRY_CAST(tick ->> 1 AS DECIMAL(22, 10)) AS volume,
           make_timestamp(floor(TRY_CAST(tick ->> 2 AS DECIMAL(24, 12)) * 1000000)::BIGINT) AS time,
           tick ->> 3 AS buy_sell, tick ->> 4 AS market_limit, tick ->> 5 AS misc, TRY_CAST(tick ->> 6 AS BIGINT) AS id,
           regexp_full_match(tick::VARCHAR,
               '\[("-?\d+(\.\d{1,10}0*)?",){2}[-+.eE\d]+(,"([^"\\]|\\.)*"){3},-?\d+\]') AS sound
    FROM listed
)
SELECT * EXCLUDE (sound)
FROM ticks
QUALIFY bool_and(price + volume IS NOT NULL AND time IS NOT NULL AND id IS NOT NULL AND sound)
    OVER (PARTITION BY response_id)
