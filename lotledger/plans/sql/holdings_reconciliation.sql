WITH entries AS (
    SELECT e.account_id, e.asset, coalesce(e.amount, 0) AS amount, coalesce(e.fee, 0) AS fee,
           r.account_id IS NOT NULL AS rejected, t.account_id IS NOT NULL AS traded
    FROM ${legs} e
    LEFT JOIN ${rejected_refids} r ON r.account_id = e.account_id AND r.refid IS NOT DISTINCT FROM e.refid
    LEFT JOIN ${trade_transactions} t ON t.account_id = e.account_id AND t.refid = e.refid
    WHERE e.asset IS NOT NULL
),
books AS (
    SELECT account_id, asset, sum(amount - fee) AS holding, sum(if(rejected OR traded, 0, -amount)) AS withdrawn,
           sum(fee) AS fees, sum(if(rejected, amount, 0)) AS rejected_amount
    FROM entries GROUP BY ALL
),
explained AS (
    SELECT account_id, asset, holding, open_quantity, shortfall, withdrawn, fees, rejected_amount
    FROM books
    LEFT JOIN (SELECT account_id, asset, sum(remaining) AS open_quantity FROM ${lot_balances} GROUP BY ALL) o
        USING (account_id, asset)
    LEFT JOIN (SELECT account_id, asset, sum(shortfall) AS shortfall FROM ${audit_shortfall} GROUP BY ALL) s
        USING (account_id, asset)
)
SELECT account_id, asset, coalesce(COLUMNS(* EXCLUDE (account_id, asset)), 0)::DECIMAL(32, 10) FROM explained
