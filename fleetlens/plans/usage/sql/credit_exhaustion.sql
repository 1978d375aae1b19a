WITH balances AS (
    SELECT *, cpucreditbalance < 1 AS exhausted,
           lag(cpucreditbalance, 1, 1) OVER (PARTITION BY instanceid ORDER BY period_time) >= 1
               AS had_credit
    FROM period_rows
    WHERE cpucreditbalance IS NOT NULL
)
SELECT instanceid, arg_max(instancetype, period_time) AS instancetype, count(*) AS n_periods,
       min(cpucreditbalance) AS min_balance, count(*) FILTER (exhausted) AS n_exhausted,
       count(*) FILTER (exhausted AND had_credit) AS n_exhaustions,
       min(period_time) FILTER (exhausted) AS first_exhausted,
       avg(cpu) FILTER (exhausted) AS exhausted_avg_cpu,
       max(cpusurpluscreditbalance) AS max_surplus
FROM balances
GROUP BY ALL
