SELECT accountid,
       (row_number() OVER (PARTITION BY accountid ORDER BY unused_cost DESC, instanceid))::INT
           AS position,
       instanceid, instancetype, peak_cpu, hours, unused_cost,
       sum(unused_cost) OVER (PARTITION BY accountid) AS account_unused_cost
FROM (SELECT *, price * hours * (1 - peak_cpu / 100) AS unused_cost FROM priced_machines)
WHERE peak_cpu < 60 AND price IS NOT NULL
QUALIFY position <= 10
