SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(checked_at)) AS checked_at),
       refresh_status IN ('success', 'none') AS refreshed
FROM limit_checks
WHERE regexp_full_match(check_id, 'svclim00(0[1-9]|1[0-3])')
