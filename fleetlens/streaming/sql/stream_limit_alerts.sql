WITH levels AS (
    SELECT *, CASE WHEN 5 * usage_value < 4 * limit_value THEN 'ample'
                   WHEN usage_value < limit_value THEN 'tight' ELSE 'reached' END AS new_level
    FROM limit_readings
)
SELECT account_id, region_code, service_name, check_name, checked_at,
       lag(new_level, 1, 'ample') OVER (
           PARTITION BY account_id, region_code, service_name, check_name ORDER BY checked_at)
           AS old_level,
       new_level, limit_value, usage_value
FROM levels
QUALIFY old_level != new_level
