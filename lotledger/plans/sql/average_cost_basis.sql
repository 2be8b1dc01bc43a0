WITH RECURSIVE steps AS MATERIALIZED (
    SELECT m.*, m.quantity::DOUBLE * coalesce(price, 0) AS paid
    FROM ${asset_movements} m LEFT JOIN ${price_book} p USING (account_id, asset, time)
),
pools AS (
    SELECT account_id, asset, seq, 0::DECIMAL(32, 10) AS units, 0::DOUBLE AS cost FROM steps WHERE seq = 1
    UNION ALL
    SELECT account_id, asset, seq + 1, held,
           CASE WHEN side = 'lot' THEN cost + paid WHEN held = 0 THEN 0 ELSE cost * held / units END
    FROM pools JOIN steps USING (account_id, asset, seq)
)
SELECT account_id, refid, asset, time, least(quantity, units)::DECIMAL(22, 10) AS funded,
       CASE WHEN units = 0 THEN 0 ELSE cost * least(quantity, units) / units END AS basis
FROM pools JOIN steps USING (account_id, asset, seq)
WHERE side = 'disposal'
