SELECT instance_id, listed_at, min(listed_at) OVER machine AS first_listed_at, account_id, az,
       instance_type, state_name, instancetags, volumeids
FROM listings
WINDOW machine AS (PARTITION BY instance_id)
QUALIFY listed_at = max(listed_at) OVER machine AND state_name != 'terminated'
