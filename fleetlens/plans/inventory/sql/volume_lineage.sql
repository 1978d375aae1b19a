WITH RECURSIVE holders AS (
    SELECT DISTINCT instance_id, unnest([d.ebs.volume_id FOR d IN block_devices]) AS volume_id
    FROM listings
), reaches(instance_id, other) AS (
    SELECT instance_id, instance_id FROM listings
    UNION
    SELECT reaches.instance_id, far.instance_id
    FROM reaches
    JOIN holders near ON near.instance_id = reaches.other
    JOIN holders far ON far.volume_id = near.volume_id
), members AS (
    SELECT instance_id, min(other) AS lineage_id FROM reaches GROUP BY ALL
), lineages AS (
    SELECT lineage_id, count(DISTINCT instance_id) AS n_machines,
           count(DISTINCT volume_id) AS n_volumes, min(launch_time) AS first_launch
    FROM members JOIN listings USING (instance_id) LEFT JOIN holders USING (instance_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN lineages USING (lineage_id)
