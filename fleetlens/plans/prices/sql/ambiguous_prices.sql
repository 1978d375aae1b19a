WITH variants AS (
    SELECT instancetype, region_code, count(*)::INT AS n_variants FROM offer_variants GROUP BY ALL
)
SELECT instance_type, region_code, n_variants, list(ratecode ORDER BY ratecode) AS ratecodes,
       min(priceperunit) AS min_price, max(priceperunit) AS max_price,
       min(priceperunit) FILTER (priceperunit > 0) AS list_price
FROM plain_rates JOIN variants USING (instancetype, region_code)
WHERE termtype = 'OnDemand' AND n_variants > 1
GROUP BY ALL
