SELECT DISTINCT *, sampled_at::DATE AS sample_date
FROM usable_samples
