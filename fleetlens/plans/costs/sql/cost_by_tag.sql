WITH pieces AS (
    SELECT instanceid, period_time, price,
           unnest(coalesce(string_split(nullif(instancetags, ''), ' | '), [NULL])) AS piece
    FROM priced_periods
), pairs AS (
    SELECT DISTINCT instanceid, period_time, price, split_part(piece, ':', 1) AS tag_key,
           substr(piece, length(tag_key) + 2) AS tag_value
    FROM pieces
)
SELECT tag_key, tag_value, count(DISTINCT instanceid) AS n_machines, count(*) / 2 AS hours,
       coalesce(sum(price), 0) / 2 AS cost
FROM pairs
GROUP BY ALL
