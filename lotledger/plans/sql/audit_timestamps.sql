-- Berlin's clocks skip the hour from 02:00 on the last Sunday of March and repeat it on the last Sunday of October.
SELECT DISTINCT account_id, refid, time, if(month(time) = 3, 'skipped', 'ambiguous') AS problem,
       if(month(time) = 3, NULL, epoch(date_trunc('minute', time))::BIGINT - 7200) AS minute_epoch
FROM ledger_entries
WHERE month(time) IN (3, 10) AND day(time) > 24 AND dayofweek(time) = 0 AND hour(time) = 2
