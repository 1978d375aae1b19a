WITH stretches AS (
    SELECT instanceid, period_time, min(cpu) OVER six AS lowest, avg(cpu) OVER six AS mean,
           max(cpu) OVER (PARTITION BY instanceid) AS peak_cpu
    FROM current_rows
    WHERE cpu IS NOT NULL
    WINDOW six AS (
        PARTITION BY instanceid ORDER BY period_time ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
    QUALIFY count(*) OVER six = 6 AND max(period_time) OVER six = period_time + INTERVAL 150 MINUTE
)
SELECT instanceid, count(*) AS n_stretches, max(lowest) AS held_cpu,
       first(period_time ORDER BY lowest DESC, period_time) AS held_from,
       max(mean) AS best_mean_cpu, peak_cpu
FROM stretches
GROUP BY ALL
