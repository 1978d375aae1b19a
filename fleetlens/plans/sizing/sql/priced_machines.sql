-- Each machine's usage with its list offer, if it has one.
SELECT m.*, price, vcpu, family, memory_gib
FROM machine_usage m LEFT JOIN list_offers USING (instancetype, region_code)
