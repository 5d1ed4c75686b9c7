-- What each site's document of a day holds.
-- uses: measure_values
SELECT site_id, ts::DATE AS obs_date, count(DISTINCT ts) AS n_hours,
       strftime(min(ts), '%Y-%m-%dT%H:%M:%S') AS first_timestamp,
       strftime(max(ts), '%Y-%m-%dT%H:%M:%S') AS last_timestamp,
       count(*) - count(value) AS n_nulls,
       max(value) FILTER (measure = 'aqi') AS max_aqi
FROM measure_values
GROUP BY site_id, obs_date
