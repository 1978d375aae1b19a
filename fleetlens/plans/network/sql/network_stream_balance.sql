WITH streams AS (
    SELECT *, CASE WHEN isfinite(s.bits_per_second) THEN s.bits_per_second END AS rate
    FROM (SELECT doc_id, counter, region_code, instancetype, unnest(item.streams) AS s
          FROM test_intervals)
), judged AS (
    SELECT doc_id, counter, region_code, instancetype, max(rate) AS fastest,
           sum(rate) * sum(rate) / (count(rate) * sum(rate * rate)) AS fairness,
           sum(s.retransmits) AS resent
    FROM streams
    GROUP BY ALL
    HAVING count(rate) >= 2 AND bool_or(rate != 0)
)
SELECT region_code, instancetype, count(*) AS n_intervals, avg(fairness) AS avg_fairness,
       min(fairness) AS min_fairness, max(fastest) / 1e9 AS max_stream_gbps,
       coalesce(sum(resent), 0)::BIGINT AS retransmits
FROM judged
GROUP BY ALL
