-- Every sample, with its times on the UTC clock and the reason, if any, why it is not usable.
WITH units(metric_name, own_unit) AS (
    VALUES ('CPUUtilization', 'Percent'), ('NetworkIn', 'Bytes'), ('NetworkOut', 'Bytes'),
           ('DiskReadOps', 'Count'), ('DiskWriteOps', 'Count'),
           ('CPUCreditBalance', 'Count'), ('CPUSurplusCreditBalance', 'Count')
)
SELECT instance_id, metric_name, sample_value,
       make_timestamp(epoch_us(sampled_at)) AS sampled_at,
       make_timestamp(epoch_us(received_at)) AS received_at,
       CASE WHEN metric_namespace != 'AWS/EC2' THEN 'foreign_namespace'
            WHEN own_unit IS NULL THEN 'unknown_metric'
            WHEN unit IS DISTINCT FROM own_unit THEN 'wrong_unit'
            WHEN isfinite(sample_value) IS NOT TRUE THEN 'no_value' END AS fault
FROM metric_samples LEFT JOIN units USING (metric_name)
