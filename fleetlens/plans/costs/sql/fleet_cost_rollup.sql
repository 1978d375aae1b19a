SELECT (3 - bit_count(grouping(accountid, region_code, instancetype)))::INT AS depth,
       accountid, region_code, instancetype, count(DISTINCT instanceid) AS n_machines,
       count(*) / 2 AS hours, (count(*) - count(price)) / 2 AS unpriced_hours,
       coalesce(sum(price), 0) / 2 AS cost, avg(cpu) AS avg_cpu
FROM priced_periods
GROUP BY ROLLUP (accountid, region_code, instancetype)
