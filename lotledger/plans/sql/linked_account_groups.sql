WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([from_account, to_account]) AS account_id, unnest([to_account, from_account]) AS partner
    FROM ${transfer_matches}
),
reached AS (
    SELECT DISTINCT account_id, account_id AS member FROM ledger_entries
    UNION
    SELECT r.account_id, partner FROM reached r JOIN links l ON l.account_id = r.member
)
SELECT r.account_id, min(member) AS group_id, count(*) AS group_size, count(partner) AS partners
FROM reached r LEFT JOIN links l ON l.account_id = r.account_id AND partner = member
GROUP BY ALL
