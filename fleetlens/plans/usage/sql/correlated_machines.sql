WITH members AS (
    SELECT instanceid, accountid,
           [piece[5:] FOR piece IN string_split(instancetags, ' | ') IF piece LIKE 'app:%'][1]
               AS app
    FROM latest_period_rows
), readings AS (
    SELECT members.*, period_time, cpu
    FROM members JOIN period_rows USING (instanceid)
    WHERE app != '' AND cpu IS NOT NULL
)
SELECT a.instanceid AS instance_a, b.instanceid AS instance_b, accountid, app,
       count(*) AS n_common, corr(a.cpu, b.cpu) AS correlation
FROM readings a JOIN readings b USING (accountid, app, period_time)
WHERE a.instanceid < b.instanceid
GROUP BY ALL
HAVING n_common >= 96 AND correlation >= 0.8
   AND min(a.cpu) < max(a.cpu) AND min(b.cpu) < max(b.cpu)
