WITH RECURSIVE passes(instanceid, pass, kept) AS (
    SELECT instanceid, 0, list(cpu) FROM current_rows WHERE cpu IS NOT NULL GROUP BY instanceid
    UNION ALL
    SELECT instanceid, pass + 1, [cpu FOR cpu IN kept IF cpu <= cutoff]
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_pop(kept) + 0.000001 AS cutoff FROM passes)
    WHERE list_max(kept) > cutoff
)
SELECT instanceid, max(len(kept)) AS n_readings, max(len(kept)) - min(len(kept)) AS n_removed,
       max(pass) AS n_rounds, max(list_max(kept)) AS raw_peak, min(list_max(kept)) AS regular_peak,
       arg_max(list_avg(kept), pass) AS regular_mean
FROM passes
GROUP BY ALL
