SELECT ratecode, c.sku, c.termtype, c.effectivedate, c.unit, c.priceperunit, c.location_name,
       c.instance_type, c.vcpu, c.memory, c.tenancy, c.operating_system, c.pre_installed_sw,
       c.file_id,
       CASE WHEN listed.sku IS NULL THEN 'inserted'
            WHEN c.priceperunit IS DISTINCT FROM listed.priceperunit THEN 'repriced'
            ELSE 'same_price' END AS change_kind
FROM current_prices c LEFT JOIN loaded_prices listed USING (ratecode)
