WITH loads AS (
    SELECT accountid, instanceid, period_time, vcpu, cpu * vcpu / 100 AS load,
           [piece[5:] FOR piece IN string_split(instancetags, ' | ') IF piece LIKE 'app:%'][1]
               AS app
    FROM priced_periods
    WHERE cpu IS NOT NULL AND vcpu > 0
), apart AS (
    SELECT accountid, app, count(*) AS n_machines, sum(peak) AS sum_of_peaks
    FROM (SELECT accountid, app, instanceid, max(load) AS peak FROM loads GROUP BY ALL)
    GROUP BY ALL
), together AS (
    SELECT accountid, app, max(total) AS peak_of_sum, max(cores)::BIGINT AS peak_vcpu
    FROM (SELECT accountid, app, period_time, sum(load) AS total, sum(vcpu) AS cores
          FROM loads GROUP BY ALL)
    GROUP BY ALL
)
SELECT * FROM apart JOIN together USING (accountid, app) WHERE app != ''
