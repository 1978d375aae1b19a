WITH matched AS (
    SELECT s.*, account_id, instance_type
    FROM (SELECT DISTINCT * FROM cpu_samples) s
    LEFT JOIN listings l
      ON l.instance_id = s.instance_id
     AND listed_at BETWEEN sampled_at - INTERVAL 48 HOUR AND sampled_at
    QUALIFY row_number()
        OVER (PARTITION BY s.instance_id, sampled_at, sample_value ORDER BY listed_at DESC) = 1
)
SELECT sampled_at::DATE AS sample_date, account_id, instance_type, count(*) AS n_samples,
       count(DISTINCT instance_id) AS n_machines, avg(sample_value) AS avg_cpu,
       max(sample_value) AS max_cpu
FROM matched
GROUP BY ALL
