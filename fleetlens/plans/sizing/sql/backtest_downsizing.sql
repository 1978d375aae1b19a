WITH figures AS (
    SELECT instanceid, run_date, instancetype, region_code, unnest(['peak', 'p95']) AS basis,
           unnest([max(cpu), quantile_disc(cpu, 0.95)]) AS sizing_cpu
    FROM (SELECT DISTINCT * FROM typed_archive WHERE statistic = 'Maximum' AND accountid NOT NULL)
    GROUP BY instanceid, run_date, instancetype, region_code
), advice AS (
    SELECT f.*, t.instancetype AS target_type, 730 * (o.price - t.price) AS monthly_saving,
           o.vcpu, t.vcpu AS target_vcpu
    FROM figures f
    JOIN list_offers o USING (instancetype, region_code)
    JOIN list_offers t ON t.region_code = o.region_code AND t.family = o.family
    WHERE sizing_cpu < 60 AND o.vcpu > 0 AND t.vcpu > 0 AND t.price < o.price
      AND sizing_cpu * o.vcpu < 60 * t.vcpu
    QUALIFY row_number() OVER (PARTITION BY f ORDER BY t.price, t.instancetype) = 1
)
SELECT a.* EXCLUDE (vcpu, target_vcpu), count(cpu) AS n_later,
       count(*) FILTER (cpu * vcpu >= 60 * target_vcpu) AS n_tight,
       count(*) FILTER (cpu * vcpu >= 100 * target_vcpu) AS n_overloaded,
       max(cpu * vcpu / target_vcpu) AS later_peak_cpu
FROM advice a LEFT JOIN period_rows p
  ON p.instanceid = a.instanceid AND p.instancetype = a.instancetype AND period_time >= a.run_date
GROUP BY ALL
