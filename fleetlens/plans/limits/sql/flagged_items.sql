SELECT account_id, check_id, item_no,
       if(item.metadata[1] = '-', 'global', item.metadata[1]) AS region_code,
       item.metadata[2] AS service_name, item.metadata[3] AS check_name,
       item.metadata[4] AS limit_text, item.metadata[5] AS usage_text,
       item.metadata[6] AS status_text, checked_at, refreshed
FROM (SELECT *, unnest(flagged_resources) AS item,
             generate_subscripts(flagged_resources, 1)::INT AS item_no
      FROM wanted_checks)
