WITH times AS (
    SELECT instance_id, sampled_at, max(sample_value) AS cpu FROM cpu_samples GROUP BY ALL
), pairs AS (
    SELECT instance_id, sampled_at AS gap_start, lead(sampled_at) OVER machine AS gap_end,
           cpu AS cpu_before, lead(cpu) OVER machine AS cpu_after
    FROM times
    WINDOW machine AS (PARTITION BY instance_id ORDER BY sampled_at)
)
SELECT instance_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds, cpu_before, cpu_after
FROM pairs
WHERE gap_end > gap_start + INTERVAL 60 MINUTE
