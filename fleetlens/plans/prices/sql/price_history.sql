WITH observed AS (
    SELECT ratecode, effectivedate, min(priceperunit) AS price
    FROM (SELECT * FROM loaded_prices UNION ALL BY NAME SELECT * FROM downloaded_rates)
    WHERE priceperunit IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT *, lag(price) OVER rate AS previous_price, row_number() OVER rate AS edition,
           count(*) OVER (PARTITION BY ratecode) AS n_all
    FROM observed
    WINDOW rate AS (PARTITION BY ratecode ORDER BY effectivedate)
    QUALIFY price IS DISTINCT FROM previous_price
)
SELECT ratecode, effectivedate AS valid_from, lead(effectivedate) OVER rate AS valid_to,
       price AS priceperunit, previous_price,
       (coalesce(lead(edition) OVER rate, n_all + 1) - edition)::INT AS n_editions
FROM starts
WINDOW rate AS (PARTITION BY ratecode ORDER BY effectivedate)
