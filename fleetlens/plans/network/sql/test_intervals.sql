-- One row per interval of a landed test, with its finite throughput as bps.
SELECT *, CASE WHEN isfinite(item.sum.bits_per_second) THEN item.sum.bits_per_second END AS bps
FROM (SELECT doc_id, region_code, instancetype, test_start.timesecs,
             len(intervals)::INT AS n_intervals, unnest(intervals) AS item,
             generate_subscripts(intervals, 1)::INT AS counter
      FROM network_docs)
