WITH machines AS (
    SELECT instanceid, instancetype, az, region_code, count(accountid) AS n_accounted,
           count(*) AS n_rows, max(cpu) AS maxcpu
    FROM typed_archive
    GROUP BY ALL
), explained AS (
    SELECT instanceid, instancetype, az,
           CASE WHEN n_accounted = 0 THEN 'no_account'
                WHEN region_code NOT IN (SELECT region_code FROM region_names) THEN 'unknown_region'
                WHEN NOT EXISTS (FROM price_list WHERE instance_type = m.instancetype)
                    THEN 'unknown_type'
                WHEN NOT EXISTS (FROM offer_variants v WHERE v.instancetype = m.instancetype
                                                         AND v.region_code = m.region_code)
                    THEN 'no_standard_offer' END AS reason,
           n_rows, maxcpu
    FROM machines m
)
SELECT * FROM explained WHERE reason IS NOT NULL
