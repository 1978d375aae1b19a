WITH peaks AS (
    SELECT az, instancetype, region_code, instanceid, instancetags,
           max(cpu) AS maxcpu, max(iops) AS maxiops, max(mbps) AS maxnetwork
    FROM typed_archive
    WHERE accountid IS NOT NULL
    GROUP BY ALL
), underused AS (
    SELECT * FROM peaks QUALIFY max(maxcpu) OVER (PARTITION BY instanceid) < 60
)
SELECT az, v.* EXCLUDE (region_code), instanceid, maxcpu, maxiops, maxnetwork, instancetags
FROM underused JOIN offer_variants v USING (instancetype, region_code)
