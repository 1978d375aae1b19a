WITH streaks AS (
    SELECT *
    FROM limit_readings
    QUALIFY age = count(*) FILTER (5 * usage_value >= 4 * limit_value) OVER (
        PARTITION BY account_id, region_code, service_name, check_name ORDER BY age)
)
SELECT * EXCLUDE (age), limit_value - usage_value AS headroom,
       usage_value / limit_value AS used_share, min(checked_at) OVER one_limit AS tight_since,
       (count(*) OVER one_limit)::INT AS n_tight
FROM streaks
WINDOW one_limit AS (PARTITION BY account_id, region_code, service_name, check_name)
QUALIFY age = 1
