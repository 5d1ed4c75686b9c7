-- The history after all live rows, with the sensors' mean as the PM2.5 of every hour that has one.
-- uses: merge_live_rows, hourly_means
SELECT hours.* REPLACE (coalesce(means.ground_pm25, hours.ground_pm25) AS ground_pm25),
       coalesce(means.n_readings, 0) AS n_readings
FROM merge_live_rows AS hours LEFT JOIN hourly_means AS means USING (site_id, ts)
