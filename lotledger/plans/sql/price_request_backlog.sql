SELECT n.*, coalesce(attempts, 0) AS attempts
FROM (
    SELECT pair, epoch(date_trunc('minute', time))::BIGINT AS since, count(*) AS lookups,
           count(DISTINCT account_id) AS accounts
    FROM (SELECT account_id, asset, time FROM ledger_entries EXCEPT SELECT account_id, asset, time FROM ${price_book})
    JOIN asset_pairs USING (asset)
    WHERE time IS NOT NULL AND pair IS NOT NULL
    GROUP BY ALL
) n LEFT JOIN ${request_prices} r USING (pair, since)
WHERE price IS NULL
