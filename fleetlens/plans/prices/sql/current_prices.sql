-- The winning record of each rate, from the loaded list and the downloads.
SELECT *
FROM (SELECT * FROM loaded_prices UNION ALL BY NAME SELECT * FROM downloaded_rates)
QUALIFY row_number() OVER (
    PARTITION BY ratecode ORDER BY effectivedate DESC, file_id DESC NULLS LAST, record_no DESC) = 1
