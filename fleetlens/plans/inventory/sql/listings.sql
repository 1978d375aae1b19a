-- Each listing once, with times on the UTC clock, its region, tag text and volume text.
SELECT DISTINCT ON (instance_id, listed_at)
       * REPLACE (make_timestamp(epoch_us(listed_at)) AS listed_at,
                  make_timestamp(epoch_us(launch_time)) AS launch_time),
       az[:-2] AS region_code,
       coalesce(array_to_string(
           [array_to_string(
               [regexp_replace(replace(coalesce(text, ''), ',', ' '), '[^\w *.-]', '', 'g')
                FOR text IN [tag.tag_key, tag.tag_value]], ':')
            FOR tag IN instance_tags IF tag IS NOT NULL], ' | '), '') AS instancetags,
       coalesce(array_to_string([device.ebs.volume_id FOR device IN block_devices], ' | '), '')
           AS volumeids
FROM instance_listings
