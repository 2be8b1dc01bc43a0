WITH entries AS (
    SELECT *, date_trunc('month', time)::DATE AS month FROM ${legs} WHERE time IS NOT NULL AND asset IS NOT NULL
),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start FROM entries),
holdings AS (
    SELECT account_id, asset, month_start, sum(coalesce(amount, 0) - coalesce(fee, 0)) AS holding
    FROM entries JOIN months ON month <= month_start
    GROUP BY ALL
),
closes AS (
    SELECT pair, month_start, last(price ORDER BY time, id) AS close
    FROM market_ticks JOIN months ON time < month_start + INTERVAL 1 MONTH
    GROUP BY ALL
),
quoted AS (
    SELECT h.*, if(p.asset IS NOT NULL AND pair IS NULL, 1, close) AS price
    FROM holdings h LEFT JOIN asset_pairs p USING (asset) LEFT JOIN closes USING (pair, month_start)
)
SELECT account_id, month_start, count(*) FILTER (holding != 0) AS assets,
       count(*) FILTER (holding != 0 AND price IS NULL) AS unpriced,
       coalesce(sum(holding::DOUBLE * price), 0) AS market_value
FROM quoted
GROUP BY ALL
