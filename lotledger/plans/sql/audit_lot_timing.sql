SELECT account_id, refid, refid_foundings, time, time_founding, count(*) AS claims,
       if(time = time_founding, 'same_instant', 'future_lot') AS reason
FROM filed_allocations
WHERE time <= time_founding
GROUP BY ALL
