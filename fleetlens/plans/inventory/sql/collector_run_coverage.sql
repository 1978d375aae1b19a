WITH collected AS (
    SELECT instanceid AS instance_id, run_date, max(accountid) AS accountid, max(az) AS az
    FROM typed_archive
    WHERE statistic = 'Maximum'
    GROUP BY ALL
), running AS (
    SELECT instance_id, run_date, account_id, az
    FROM listings
    JOIN (SELECT DISTINCT run_date FROM collected)
      ON listed_at BETWEEN run_date - INTERVAL 48 HOUR AND run_date
    QUALIFY listed_at = max(listed_at) OVER (PARTITION BY instance_id, run_date)
        AND state_name = 'running'
)
SELECT run_date, coalesce(r.account_id, c.accountid) AS account_id,
       coalesce(r.az, c.az)[:-2] AS region_code, count(r.az) AS n_running,
       count(c.az) AS n_collected, count(*) - count(c.az) AS n_missing,
       count(*) - count(r.az) AS n_unexpected
FROM running r FULL JOIN collected c USING (instance_id, run_date)
GROUP BY ALL
