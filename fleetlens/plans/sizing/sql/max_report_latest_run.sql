WITH newest AS (
    SELECT *
    FROM typed_archive
    WHERE accountid IS NOT NULL AND statistic = 'Maximum'
    QUALIFY run_date = max(run_date) OVER (PARTITION BY accountid, region_code)
), underused AS (
    SELECT * FROM newest QUALIFY max(cpu) OVER (PARTITION BY instanceid) < 60
)
SELECT az, v.* EXCLUDE (region_code), instanceid, max(cpu) AS maxcpu, max(iops) AS maxiops,
       max(mbps) AS maxnetwork, instancetags, run_date
FROM underused JOIN offer_variants v USING (instancetype, region_code)
GROUP BY ALL
