WITH machines AS (
    SELECT account_id, unnest(['app', 'env', 'team']) AS required_key,
           coalesce([tag.tag_key FOR tag IN instance_tags
                     IF replace(tag.tag_value, ' ', '') != '' AND tag.tag_key IS NOT NULL], [])
               AS filled
    FROM latest_listings
    WHERE state_name = 'running'
), findings AS (
    SELECT account_id, required_key, list_contains(filled, required_key) AS tagged,
           list_contains([translate(key, 'AEMNPTV', 'aemnptv') FOR key IN filled], required_key)
               AS in_any_case
    FROM machines
)
SELECT account_id, required_key, count(*) AS n_machines, count(*) FILTER (tagged) AS n_tagged,
       count(*) FILTER (in_any_case AND NOT tagged) AS n_miscased,
       count(*) FILTER (NOT in_any_case) AS n_missing
FROM findings
GROUP BY ALL
