WITH hot AS (
    SELECT instanceid, period_time, cpu,
           epoch(period_time)
           - 1800 * row_number() OVER (PARTITION BY instanceid ORDER BY period_time) AS episode
    FROM period_rows
    WHERE cpu >= 90
)
SELECT instanceid, min(period_time) AS episode_start,
       max(period_time) + INTERVAL 30 MINUTE AS episode_end, count(*)::INT AS n_periods,
       max(cpu) AS peak_cpu, avg(cpu) AS avg_cpu
FROM hot
GROUP BY instanceid, episode
HAVING n_periods >= 4
