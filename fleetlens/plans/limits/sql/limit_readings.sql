-- One reading per limit and run, numbered by age: the latest is 1.
WITH parsed AS (
    SELECT account_id, region_code, service_name, check_name, checked_at,
           try_cast(regexp_extract(limit_text, '^\d{1,15}$') AS BIGINT) AS limit_value,
           try_cast(regexp_extract(usage_text, '^\d{1,15}$') AS BIGINT) AS usage_value
    FROM flagged_items
    WHERE refreshed
), worst AS (
    SELECT account_id, region_code, service_name, check_name, checked_at,
           first(limit_value ORDER BY usage_value DESC, limit_value) AS limit_value,
           max(usage_value) AS usage_value
    FROM parsed
    WHERE COLUMNS(*) IS NOT NULL AND limit_value > 0
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY account_id, region_code, service_name, check_name ORDER BY checked_at DESC) AS age
FROM worst
