-- The period rows of each machine's latest type, with its latest attributes.
SELECT instanceid, instancetype, latest.accountid, latest.az, latest.region_code,
       latest.instancetags, p.period_time, p.cpu, p.iops, p.mbps
FROM period_rows p JOIN latest_period_rows latest USING (instanceid, instancetype)
