-- Products are compared as whole numbers of their last decimal. The lot fee, a quotient, is compared to 12 digits.
WITH units AS (
    SELECT *, replace(COLUMNS('^(amount_buy|price_buy|fee_buy|fee_price_buy|quantity|price_sell)$')::VARCHAR, '.',
           '')::HUGEINT AS 'whole_\1'
    FROM ${cost_report}
    WHERE asset_sell != 'ZEUR'
),
sales AS (
    SELECT account_id, asset_sell, refid, max(time) AS time, min(time_founding) AS time_founding,
           max(buy_cost) AS p, max(buy_fee_cost) AS f, max(sell_cost_agg) AS b, max(sell_fee_cost_agg) AS g,
           max(whole_amount_buy * whole_price_buy) AS whole_p, max(whole_fee_buy * whole_fee_price_buy) AS whole_f,
           sum(coalesce(whole_quantity * whole_price_sell, 0)) FILTER (sell_cost_agg IS NOT NULL) AS whole_b
    FROM units
    GROUP BY account_id, asset_sell, refid
),
different AS (
    SELECT account_id, asset_sell, max(time) AS time, min(time_founding) AS time_founding,
           coalesce(max(p), 0) AS p, coalesce(max(f), 0) AS f, coalesce(max(b), 0) AS b, coalesce(max(g), 0) AS g
    FROM sales
    GROUP BY account_id, asset_sell, whole_p, whole_f, whole_b, printf('%.11e', sales.g * pi())::DOUBLE
)
SELECT account_id, asset_sell, fsum(p + f) AS buy_cost, fsum(f) AS buy_fee_cost, fsum(b + g) AS sell_cost,
       fsum(g) AS sell_fee_cost, max(time) AS sell_time, min(time_founding) AS buy_time, fsum(p + f - b - g) AS gain
FROM different
GROUP BY account_id, asset_sell
