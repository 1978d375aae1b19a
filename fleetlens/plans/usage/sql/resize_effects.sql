WITH changes AS (
    SELECT instance_id, listed_at AS changed_by, lag(listed_at) OVER machine AS last_old_at,
           lag(instance_type) OVER machine AS old_type, instance_type AS new_type
    FROM listings
    WINDOW machine AS (PARTITION BY instance_id ORDER BY listed_at)
    QUALIFY old_type != new_type
), readings AS (
    SELECT changes.*,
           CASE WHEN period_time >= last_old_at - INTERVAL 48 HOUR AND period_time < last_old_at
                THEN cpu END AS earlier,
           CASE WHEN period_time >= changed_by AND period_time < changed_by + INTERVAL 48 HOUR
                THEN cpu END AS later
    FROM changes LEFT JOIN period_rows ON instanceid = instance_id
)
SELECT * EXCLUDE (earlier, later), count(earlier) AS n_before, count(later) AS n_after,
       quantile_disc(earlier, 0.95) AS p95_before, quantile_disc(later, 0.95) AS p95_after,
       max(earlier) AS peak_before, max(later) AS peak_after
FROM readings
GROUP BY ALL
