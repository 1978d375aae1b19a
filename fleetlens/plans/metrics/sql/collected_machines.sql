-- The machines of the run at midnight before 31 March.
SELECT *
FROM listings
WHERE listed_at <= TIMESTAMP '2025-03-31'
QUALIFY listed_at = max(listed_at) OVER (PARTITION BY instance_id) AND state_name = 'running'
