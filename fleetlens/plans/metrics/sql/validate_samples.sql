WITH verdicts AS (
    SELECT metric_name, instance_id,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN sample_value < 0 OR (metric_name = 'CPUUtilization' AND sample_value > 100)
                    THEN 'out_of_range'
                WHEN row_number() OVER deliveries > 1 THEN 'repeat'
                ELSE 'ok' END AS verdict
    FROM judged_samples
    WINDOW deliveries AS (PARTITION BY fault, instance_id, metric_name, sampled_at, sample_value)
)
SELECT metric_name, verdict, count(*) AS n_rows, count(DISTINCT instance_id) AS n_machines
FROM verdicts
GROUP BY ALL
