WITH trends AS (
    SELECT account_id, region_code, service_name, check_name, count(*)::INT AS n_readings,
           max(checked_at) AS checked_at, arg_min(limit_value, age) AS limit_value,
           arg_min(usage_value, age) AS usage_value,
           regr_slope(usage_value, epoch(checked_at) / 86400) AS daily_growth
    FROM limit_readings
    GROUP BY ALL
)
SELECT *, greatest((limit_value - usage_value) / daily_growth, 0) AS days_left
FROM trends
WHERE n_readings >= 3 AND daily_growth >= 0.01
