-- The different ways in which a report can show a type in a region.
SELECT DISTINCT instancetype, region_code, vcpu, memory, storage_text AS storage,
       network_performance, processor_architecture, priceperunit
FROM plain_rates
WHERE termtype = 'OnDemand'
