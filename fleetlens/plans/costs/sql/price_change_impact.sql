WITH repriced AS (
    SELECT o.instance_type, region_code, price,
           coalesce(first(d.priceperunit ORDER BY d.effectivedate DESC, d.priceperunit), price)
               AS new_price
    FROM list_offers o
    LEFT JOIN downloaded_rates d
      ON d.ratecode = o.ratecode AND d.effectivedate > o.effectivedate AND d.priceperunit > 0
    GROUP BY o.instance_type, region_code, price
)
SELECT account_id, count(*) AS n_machines, count(*) FILTER (new_price < price) AS n_cheaper,
       count(*) FILTER (new_price > price) AS n_dearer,
       sum(price) AS old_hourly, sum(new_price) AS new_hourly
FROM latest_listings JOIN repriced USING (instance_type, region_code)
WHERE state_name = 'running'
GROUP BY ALL
