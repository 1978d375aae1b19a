-- The periods of running machines in the midnight runs of 26 to 31 March, complete or not.
WITH runs AS (
    SELECT range AS run_time, range - INTERVAL 120 HOUR AS since
    FROM range(TIMESTAMP '2025-03-26', TIMESTAMP '2025-04-01', INTERVAL 1 DAY)
), machines AS (
    SELECT * FROM listings JOIN runs ON listed_at <= run_time
    QUALIFY listed_at = max(listed_at) OVER (PARTITION BY run_time, instance_id)
), reported AS (
    SELECT run_time, instance_id, count(DISTINCT metric_name) AS n_reported
    FROM usable_samples JOIN runs ON sampled_at >= since AND sampled_at < run_time
    GROUP BY ALL
)
SELECT m.instance_id AS instanceid, period_time, account_id AS accountid, az,
       instance_type AS instancetype, instancetags,
       coalesce(root_device_type = 'ebs', false) AS ebsbacked, volumeids,
       launch_time AS instancelaunchtime, p.* EXCLUDE (instance_id, period_time),
       n_metrics = n_reported AS complete, run_time::DATE AS run_date
FROM machines m
JOIN reported USING (run_time, instance_id)
JOIN period_maxima p
  ON p.instance_id = m.instance_id AND period_time >= since AND period_time < run_time
WHERE state_name = 'running'
