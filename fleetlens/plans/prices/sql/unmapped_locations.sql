SELECT location_name, count(DISTINCT ratecode) AS n_rates, count(DISTINCT instance_type) AS n_types
FROM (SELECT * FROM loaded_prices UNION ALL BY NAME SELECT * FROM downloaded_rates)
LEFT JOIN region_names USING (location_name)
WHERE instance_type IS NOT NULL AND region_code IS NULL
GROUP BY ALL
