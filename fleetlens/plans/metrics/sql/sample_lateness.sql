SELECT sampled_at::DATE AS sample_date, metric_name, count(*) AS n_rows,
       count(*) FILTER (delay < 0) AS n_early,
       count(*) FILTER (delay > 1800) AS n_over_period,
       count(*) FILTER (delay > 86400) AS n_over_day,
       quantile_disc(delay, 0.5) AS p50_delay, quantile_disc(delay, 0.99) AS p99_delay,
       max(delay) AS max_delay
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(sampled_at)) / 1e6)::BIGINT AS delay
      FROM judged_samples)
GROUP BY ALL
