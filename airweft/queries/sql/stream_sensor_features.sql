-- The PM2.5 features after all sensor readings and live rows.
-- uses: hourly_means
-- applies: pm25_features to sensor_history as history
SELECT site_id, ts, coalesce(means.n_readings, 0) AS n_readings, applied.* EXCLUDE (site_id, ts)
FROM applied LEFT JOIN hourly_means AS means USING (site_id, ts)
