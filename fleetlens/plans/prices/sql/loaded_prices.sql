-- Each rate of the price list once; a price that is not finite is null.
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(priceperunit) THEN priceperunit END AS priceperunit)
FROM price_list
