WITH advice AS (
    SELECT m.accountid, greatest(d.monthly_saving, c.monthly_saving, i.monthly_cost) AS best,
           CASE best WHEN d.monthly_saving THEN 'downsize'
                     WHEN c.monthly_saving THEN 'change_type' ELSE 'switch_off' END AS action
    FROM machine_usage m
    LEFT JOIN downsize_recommendations d USING (instanceid)
    LEFT JOIN cheapest_fitting_type c USING (instanceid)
    LEFT JOIN idle_machines i USING (instanceid)
)
SELECT accountid, action, count(*) AS n_machines, sum(best) AS monthly_saving
FROM advice
WHERE best IS NOT NULL
GROUP BY ALL
