SELECT *
FROM listings
QUALIFY listed_at = max(listed_at) OVER (PARTITION BY instance_id)
