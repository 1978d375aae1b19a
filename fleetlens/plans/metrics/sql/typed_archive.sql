-- Every archive row with proper types, the parts of its path, its region and its rates.
WITH parsed AS (
    SELECT instanceid, accountid, az, instancetype, instancetags, volumeids, file_path,
           CASE lower(ebsbacked) WHEN 'true' THEN true WHEN 'false' THEN false END AS ebsbacked,
           try_strptime(
               regexp_extract(
                   COLUMNS('^(instancelaunchtime|period_time)$'),
                   '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\+00:00$', 1),
               '%Y-%m-%d %H:%M:%S') AS '\0',
           list_filter(
               [try_cast(regexp_extract(
                   COLUMNS('^(cpu|network|disk).*'),
                   '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE)],
               lambda number: isfinite(number))[1] AS '\0',
           regexp_extract(
               file_path,
               '^metrics/([^/]+)/(\d{4}/\d\d/\d\d)/([^/]*)'
               || '-\[(\d{4}-\d\d-\d\d)\]-\[(\d{4}-\d\d-\d\d)\]\.parquet$',
               ['statistic', 'run', 'region', 'since', 'until']) AS path
    FROM metric_archive
), dated AS (
    SELECT *, [try_cast(day AS DATE) FOR day IN [path.run, path.since, path.until]] AS dates,
           list_count(dates) = 3 AS in_form
    FROM parsed
)
SELECT * EXCLUDE (path, dates, in_form),
       CASE WHEN in_form THEN path.statistic END AS statistic,
       CASE WHEN in_form THEN dates[1] END AS run_date,
       CASE WHEN in_form THEN path.region END AS file_region,
       CASE WHEN in_form THEN dates[2] END AS from_date,
       CASE WHEN in_form THEN dates[3] END AS to_date,
       az[:-2] AS region_code,
       cpuutilization AS cpu,
       diskreadops / 60 + diskwriteops / 60 AS iops,
       networkin / 60 / 1024 / 1024 * 8 + networkout / 60 / 1024 / 1024 * 8 AS mbps
FROM dated
