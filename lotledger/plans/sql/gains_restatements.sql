WITH revised AS ${ledger_upsert}
SELECT account_id, tax_year, coalesce(o.disposals, 0) AS old_disposals, coalesce(n.disposals, 0) AS new_disposals,
       coalesce(o.net_gain, 0) AS old_gain, coalesce(n.net_gain, 0) AS new_gain, new_gain - old_gain AS change
FROM ${yearly_results} o
FULL JOIN (WITH ledger_entries AS (SELECT * FROM revised) SELECT * FROM ${yearly_results}) n
    USING (account_id, tax_year)
WHERE old_disposals != new_disposals OR abs(round(change, 10)) > 0.005
