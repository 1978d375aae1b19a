SELECT report_name, az, instancetype, vcpu, memory, storage, network_performance,
       processor_architecture, priceperunit, instanceid, instancetags, region, maxcpu, maxiops,
       maxnetwork, p95cpu, p95iops, p95network, min, max, avg, p95
FROM (
    SELECT 'max_report' AS report_name, * FROM max_report
    UNION ALL BY NAME SELECT 'p95_report' AS report_name, * FROM p95_report
    UNION ALL BY NAME SELECT 'network_report' AS report_name, * FROM network_report
)
