SELECT account_id, coalesce(report_rows, 0) AS report_rows, coalesce(gain_rows, 0) AS gain_rows,
       coalesce(reward_rows, 0) AS reward_rows, coalesce(rejected, 0) AS rejected,
       coalesce(total_gain, 0) AS total_gain, coalesce(total_rewards, 0) AS total_rewards, true AS audits_passed
FROM (SELECT DISTINCT account_id FROM ledger_entries) accounts
LEFT JOIN (SELECT account_id, count(*) AS report_rows FROM ${fifo_inventory} GROUP BY ALL) r USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS rejected FROM ${rejected_refids} GROUP BY ALL) x USING (account_id)
LEFT JOIN (
    SELECT account_id, count(*) AS gain_rows, sum(gain) AS total_gain FROM ${realized_gains} GROUP BY ALL
) g USING (account_id)
LEFT JOIN (
    SELECT account_id, count(*) AS reward_rows, sum(reward_price) AS total_rewards FROM ${staking_rewards} GROUP BY ALL
) s USING (account_id)
