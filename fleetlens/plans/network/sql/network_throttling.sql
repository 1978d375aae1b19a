WITH points AS (
    SELECT doc_id, region_code, instancetype, counter, bps,
           row_number() OVER (PARTITION BY doc_id ORDER BY counter) AS place
    FROM test_intervals
    WHERE bps IS NOT NULL
), opened AS (
    SELECT *, max(bps) FILTER (place <= 3) OVER (PARTITION BY doc_id) AS opening FROM points
), marked AS (
    SELECT *, bool_and(bps < 0.75 * opening) OVER (PARTITION BY doc_id ORDER BY counter DESC)
                  AS in_tail
    FROM opened
)
SELECT doc_id, region_code, instancetype, opening / 1e9 AS opening_gbps,
       count(*) FILTER (in_tail) >= 3 AS throttled,
       CASE WHEN throttled THEN min(counter) FILTER (in_tail) END AS throttle_minute,
       if(throttled, avg(bps) FILTER (in_tail), avg(bps)) / 1e9 AS sustained_gbps
FROM marked
GROUP BY doc_id, region_code, instancetype, opening
HAVING count(*) >= 6
