WITH named AS (
    SELECT file_id, record_no,
           map_from_entries([(name, fields[list_position(names, name)])
                             FOR name IN list_distinct(names)]) AS f
    FROM good_price_records
)
SELECT file_id, record_no, f['ratecode'] AS ratecode, f['sku'] AS sku, f['termtype'] AS termtype,
       f['pricedescription'] AS pricedescription,
       try_cast(regexp_extract(f['effectivedate'], '^\d{4}-\d\d-\d\d$') AS DATE) AS effectivedate,
       f['unit'] AS unit,
       try_cast(regexp_extract(f['priceperunit'], '^ *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *$')
                AS DOUBLE) AS priceperunit,
       f['servicecode'] AS servicecode, f['location'] AS location_name,
       f['instance_type'] AS instance_type,
       try_cast(regexp_extract(f['vcpu'], '^\d+$') AS INT) AS vcpu,
       f['memory'] AS memory, f['storage'] AS storage_text,
       f['network_performance'] AS network_performance,
       f['processor_architecture'] AS processor_architecture, f['tenancy'] AS tenancy,
       f['operating_system'] AS operating_system, f['pre_installed_s/w'] AS pre_installed_sw,
       f['capacitystatus'] AS capacitystatus
FROM named
