WITH fleet AS (
    SELECT instance_type, region_code, price, count(*) AS n_machines
    FROM latest_listings JOIN list_offers USING (instance_type, region_code)
    WHERE state_name = 'running'
    GROUP BY ALL
)
SELECT instance_type, f.region_code, n_machines, f.price, o.region_code AS cheapest_region,
       o.price AS cheapest_price, 730 * n_machines * (f.price - o.price) AS monthly_saving
FROM fleet f JOIN list_offers o USING (instance_type)
QUALIFY row_number() OVER (
    PARTITION BY instance_type, f.region_code
    ORDER BY o.price, o.region_code != f.region_code, o.region_code) = 1
