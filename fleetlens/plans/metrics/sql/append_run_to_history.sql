WITH earlier AS (
    SELECT instanceid, max(cpu) AS old_peak_cpu
    FROM typed_archive WHERE accountid IS NOT NULL GROUP BY ALL
), added AS (
    SELECT instanceid, max(cpuutilization) AS new_peak_cpu FROM collect_metrics GROUP BY ALL
)
SELECT instanceid, old_peak_cpu, new_peak_cpu, greatest(old_peak_cpu, new_peak_cpu) AS peak_cpu,
       CASE WHEN peak_cpu < 60 THEN if(old_peak_cpu < 60, 'stays', 'joins')
            ELSE if(old_peak_cpu < 60, 'leaves', 'never') END AS outcome
FROM earlier FULL JOIN added USING (instanceid)
