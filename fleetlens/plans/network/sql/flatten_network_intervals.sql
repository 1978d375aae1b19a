SELECT doc_id, counter, region_code, instancetype, n_intervals,
       make_timestamp((timesecs + 60 * (counter - 1)) * 1000000) AS interval_start,
       CASE WHEN isfinite(item.sum.seconds) THEN item.sum.seconds END AS seconds,
       bps / 1e9 AS gbps, item.sum.retransmits, coalesce(len(item.streams), 0)::INT AS n_streams
FROM test_intervals
