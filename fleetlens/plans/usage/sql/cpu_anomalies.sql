WITH centred AS (
    SELECT instanceid, period_time, cpu, quantile_disc(cpu, 0.5) OVER slot AS usual_cpu
    FROM period_rows
    WHERE cpu IS NOT NULL
    WINDOW slot AS (PARTITION BY instanceid, isodow(period_time) > 5, hour(period_time))
    QUALIFY count(*) OVER slot >= 8
)
SELECT *, quantile_disc(abs(cpu - usual_cpu), 0.5) OVER slot AS spread,
       if(cpu > usual_cpu, 'high', 'low') AS direction
FROM centred
WINDOW slot AS (PARTITION BY instanceid, isodow(period_time) > 5, hour(period_time))
QUALIFY round(abs(cpu - usual_cpu), 6) > greatest(20, round(6 * spread, 6))
