SELECT *
FROM ingest_price_list
WHERE ratecode IS NOT NULL AND effectivedate IS NOT NULL AND priceperunit IS NOT NULL
