WITH hot AS (
    SELECT instance_id, sampled_at, max(sample_value) AS cpu,
           sampled_at - INTERVAL 20 MINUTE
           > lag(sampled_at) OVER (PARTITION BY instance_id ORDER BY sampled_at) AS apart
    FROM cpu_samples
    WHERE sample_value >= 90
    GROUP BY instance_id, sampled_at
)
SELECT instance_id, min(sampled_at) AS spell_start, max(sampled_at) AS spell_end,
       count(*) AS n_times, max(cpu) AS peak_cpu
FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY instance_id ORDER BY sampled_at) AS spell
      FROM hot)
GROUP BY instance_id, spell
HAVING spell_end >= spell_start + INTERVAL 60 MINUTE
