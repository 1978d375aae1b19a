WITH ready AS (
    SELECT account_id, checked_at FROM wanted_checks GROUP BY ALL HAVING bool_and(refreshed)
), latest AS (
    SELECT account_id, max(checked_at) AS checked_at FROM ready GROUP BY ALL
)
SELECT * EXCLUDE (checked_at, refreshed), checked_at::DATE AS created_date
FROM flagged_items JOIN latest USING (account_id, checked_at)
