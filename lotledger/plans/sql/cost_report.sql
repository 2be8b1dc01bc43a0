WITH priced AS (
    SELECT p.*, t.fee FROM ${priced_transactions} p JOIN ${trade_transactions} t USING (account_id, refid)
),
costs AS (
    SELECT i.*, lot.price_buy AS price_sell, lot.fee_price AS fee_price_sell, lot.fee AS fee_sell,
           own.price_buy, own.fee_price AS fee_price_buy, own.fee AS fee_buy,
           own.value_buy AS buy_cost, own.fee_value AS buy_fee_cost,
           quantity::DOUBLE * lot.price_buy AS sell_cost, quantity_pct / 100 * lot.fee_value AS sell_fee_cost
    FROM ${fifo_inventory} i
    JOIN priced own USING (account_id, refid)
    LEFT JOIN priced lot ON lot.account_id = i.account_id AND lot.refid = i.refid_foundings
)
SELECT *,
       if(buy_cost + buy_fee_cost IS NULL, NULL, coalesce(sum(sell_cost) OVER sale, 0)) AS sell_cost_agg,
       if(buy_cost + buy_fee_cost IS NULL, NULL, coalesce(sum(sell_fee_cost) OVER sale, 0)) AS sell_fee_cost_agg
FROM costs
WINDOW sale AS (PARTITION BY account_id, refid)
