WITH listed AS (
    SELECT DISTINCT instance_id, true AS is_listed
    FROM listings
    WHERE state_name = 'running'
      AND listed_at >= TIMESTAMP '2025-03-26' AND listed_at < TIMESTAMP '2025-03-31'
), reporting AS (
    SELECT instance_id, max(sampled_at) AS last_sample
    FROM usable_samples
    WHERE sampled_at >= TIMESTAMP '2025-03-26' AND sampled_at < TIMESTAMP '2025-03-31'
    GROUP BY ALL
)
SELECT instance_id,
       CASE WHEN is_listed THEN 'silent' WHEN account_id IS NULL THEN 'never_listed'
            ELSE 'not_running' END AS finding,
       account_id, instance_type, last_sample
FROM listed FULL JOIN reporting USING (instance_id) LEFT JOIN latest_listings USING (instance_id)
WHERE is_listed IS NULL OR last_sample IS NULL
