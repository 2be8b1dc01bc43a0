-- Each step passes the shares that first arose n links back one link further on.
WITH RECURSIVE links AS MATERIALIZED ${fifo_inventory},
arising AS (
    SELECT account_id, refid, 1::DOUBLE AS share,
           CASE WHEN type = 'staking' THEN 'staking' WHEN asset IN ('ZEUR', 'EUR.HOLD') THEN 'euros'
               ELSE 'coins' END AS origin
    FROM links JOIN ${legs} l USING (account_id, refid)
    WHERE asset_sell IS NULL
    UNION ALL
    SELECT account_id, refid, shortfall / quantity_sold, 'unknown' FROM ${audit_shortfall}
),
flows AS (
    SELECT * FROM arising
    UNION ALL
    SELECT l.account_id, l.refid, sum(share * quantity_pct / 100), origin
    FROM flows f JOIN links l ON l.account_id = f.account_id AND l.refid_foundings = f.refid
    GROUP BY l.account_id, l.refid, origin
)
SELECT account_id, refid, sum(if(origin = 'euros', share, 0)) AS from_euros,
       sum(if(origin = 'coins', share, 0)) AS from_coins,
       sum(if(origin = 'staking', share, 0)) AS from_staking, sum(if(origin = 'unknown', share, 0)) AS from_unknown
FROM flows
GROUP BY ALL
