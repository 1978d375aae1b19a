WITH steps AS (
    SELECT unnest(['peak', 'p95']) AS measure, range::INT AS threshold FROM range(10, 101, 10)
)
SELECT measure, threshold, count(instanceid) AS n_machines, count(price) AS n_priced,
       730 * coalesce(sum(price), 0) AS monthly_cost
FROM steps LEFT JOIN priced_machines ON if(measure = 'peak', peak_cpu, p95_cpu) < threshold
GROUP BY ALL
