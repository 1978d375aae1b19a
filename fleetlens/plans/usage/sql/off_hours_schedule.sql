WITH quiet AS (
    SELECT instanceid, isodow(period_time) > 5 AS weekend, hour(period_time)::INT AS hour
    FROM current_rows
    GROUP BY ALL
    HAVING count(cpu) >= 4 AND max(cpu) < 10
)
SELECT instanceid, instancetype,
       coalesce(list(hour ORDER BY hour) FILTER (NOT weekend), []) AS weekday_hours,
       coalesce(list(hour ORDER BY hour) FILTER (weekend), []) AS weekend_hours,
       sum(if(weekend, 2, 5))::INT AS weekly_hours, sum(if(weekend, 2, 5) * price) AS weekly_saving
FROM quiet JOIN priced_machines USING (instanceid)
WHERE peak_cpu >= 10
GROUP BY ALL
