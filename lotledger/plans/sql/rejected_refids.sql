SELECT * FROM (
    SELECT account_id, refid,
           CASE WHEN refid IS NULL THEN 'no_refid'
                WHEN count_if(is_sell) > 1 OR count_if(NOT is_sell) > 1 THEN 'several_legs'
                WHEN count(time) < count(*) THEN 'no_time'
                WHEN count(asset) < count(*) THEN 'no_asset'
           END AS reason,
           count(*) FILTER (NOT is_sell) AS buy_legs, count(*) FILTER (is_sell) AS sell_legs
    FROM ${legs}
    GROUP BY account_id, refid
)
WHERE buy_legs > 0 AND reason IS NOT NULL
