SELECT instanceid, accountid, az, instancetype, instancetags, volumeids, ebsbacked,
       instancelaunchtime, period_time, cpuutilization, networkin, networkout, diskreadops,
       diskwriteops, cpucreditbalance, cpusurpluscreditbalance,
       statistic, run_date, file_region, from_date, to_date
FROM typed_archive
