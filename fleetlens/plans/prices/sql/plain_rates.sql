-- Rates of any term for shared Linux machines without added software, in known locations.
SELECT *, instance_type AS instancetype
FROM loaded_prices JOIN region_names USING (location_name)
WHERE (servicecode, tenancy, operating_system, pre_installed_sw)
      = ('AmazonEC2', 'Shared', 'Linux', 'NA')
  AND instance_type IS NOT NULL
