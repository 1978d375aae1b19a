WITH days AS (
    SELECT accountid, instanceid, period_time::DATE AS day, count(*) / 2 AS hours,
           coalesce(sum(price / 2), 0) AS cost, arg_max(instancetype, period_time) AS latest_type
    FROM priced_periods
    GROUP BY ALL
)
SELECT coalesce(d.accountid, p.accountid) AS accountid, coalesce(d.day, p.day + 1) AS usage_date,
       CASE WHEN p.day IS NULL THEN 'started'
            WHEN d.day IS NULL THEN 'ended'
            WHEN d.latest_type != p.latest_type THEN 'resized'
            WHEN d.hours != p.hours THEN 'hours_changed'
            ELSE 'steady' END AS cause,
       count(*) AS n_machines,
       coalesce(sum(p.hours), 0) AS previous_hours, coalesce(sum(d.hours), 0) AS hours,
       coalesce(sum(p.cost), 0) AS previous_cost, coalesce(sum(d.cost), 0) AS cost
FROM days d FULL JOIN days p
  ON p.accountid = d.accountid AND p.instanceid = d.instanceid AND p.day + 1 = d.day
WHERE usage_date > (SELECT min(day) FROM days) AND usage_date <= (SELECT max(day) FROM days)
GROUP BY 1, 2, 3
