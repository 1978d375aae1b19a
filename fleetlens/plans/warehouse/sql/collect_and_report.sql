WITH machines AS (
    SELECT az, instancetype, instanceid, instancetags, max(cpuutilization) AS maxcpu,
           max(diskreadops / 60 + diskwriteops / 60) AS maxiops,
           max(networkin / 60 / 1024 / 1024 * 8 + networkout / 60 / 1024 / 1024 * 8) AS maxnetwork
    FROM collect_metrics
    GROUP BY ALL
    HAVING maxcpu < 60
)
SELECT DISTINCT az, instancetype, vcpu, memory, storage_text AS storage, network_performance,
       processor_architecture, priceperunit, instanceid, maxcpu, maxiops, maxnetwork, instancetags
FROM current_prices
JOIN region_names USING (location_name)
JOIN machines ON instancetype = instance_type AND az[:-2] = region_code
WHERE (termtype, servicecode, tenancy, operating_system, pre_installed_sw)
      = ('OnDemand', 'AmazonEC2', 'Shared', 'Linux', 'NA')
