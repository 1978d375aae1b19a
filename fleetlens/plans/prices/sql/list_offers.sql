-- The cheapest on-demand rate above zero of each type and region.
SELECT *, priceperunit AS price, split_part(instancetype, '.', 1) AS family,
       try_cast(regexp_extract(replace(memory, ',', ''), '^ *([+-]?\d+(\.\d+)?) +GiB', 1) AS DOUBLE)
           AS memory_gib,
       coalesce(storage_text != 'EBS only', false) AS has_disk,
       try_cast(regexp_extract(network_performance, '^(Up to )?([\d.]+) Gigabit$', 2) AS DOUBLE)
           AS claimed_gbps
FROM plain_rates
WHERE termtype = 'OnDemand' AND priceperunit > 0
QUALIFY row_number()
    OVER (PARTITION BY instancetype, region_code ORDER BY priceperunit, ratecode) = 1
