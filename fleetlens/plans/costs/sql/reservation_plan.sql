-- Every possible number of reservations is costed, and the cheapest is kept.
WITH running AS (
    SELECT accountid, region_code, instancetype, epoch(period_time)::BIGINT // 1800 AS half_hour,
           count(*) AS n
    FROM period_rows
    GROUP BY ALL
), rates AS (
    SELECT instancetype, region_code, price::DECIMAL(18, 10) AS on_demand,
           min(r.priceperunit)::DECIMAL(18, 10) AS reserved
    FROM plain_rates r JOIN list_offers USING (instancetype, region_code)
    WHERE r.termtype = 'Reserved' AND r.leasecontractlength = '1yr'
      AND r.purchaseoption = 'No Upfront' AND r.unit = 'Hrs' AND r.priceperunit > 0
    GROUP BY ALL
), choices AS (
    SELECT *, unnest(range(peak_machines + 1)) AS reserve_count
    FROM (SELECT accountid, region_code, instancetype, max(n) AS peak_machines
          FROM running GROUP BY ALL)
), costed AS (
    SELECT accountid, region_code, instancetype, peak_machines, reserve_count,
           sum(n * on_demand) AS unreserved,
           any_value(reserved) * reserve_count::HUGEINT
               * (SELECT max(half_hour) - min(half_hour) + 1 FROM running)
           + sum(greatest(n - reserve_count, 0) * on_demand) AS planned
    FROM choices
    JOIN running USING (accountid, region_code, instancetype)
    JOIN rates USING (instancetype, region_code)
    GROUP BY accountid, region_code, instancetype, peak_machines, reserve_count
)
SELECT * EXCLUDE (unreserved, planned), unreserved::DOUBLE / 2 AS on_demand_cost,
       planned::DOUBLE / 2 AS planned_cost
FROM costed
QUALIFY row_number()
    OVER (PARTITION BY accountid, region_code, instancetype ORDER BY planned, reserve_count) = 1
