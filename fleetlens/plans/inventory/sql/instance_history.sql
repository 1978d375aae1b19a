WITH marked AS (
    SELECT *, [instance_type, state_name, az, instancetags] AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY instance_id ORDER BY listed_at)
               AS starts
    FROM listings
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY instance_id ORDER BY listed_at) AS version_no
    FROM marked
)
SELECT instance_id, version_no::INT AS version_no, min(listed_at) AS valid_from,
       lead(min(listed_at)) OVER (PARTITION BY instance_id ORDER BY version_no) AS valid_to,
       max(listed_at) AS last_seen, instance_type, state_name, az, instancetags,
       count(*)::INT AS n_listings
FROM numbered
GROUP BY instance_id, version_no, instance_type, state_name, az, instancetags
