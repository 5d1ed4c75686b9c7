-- Each history hour with its sensor mean.
-- uses: history, hourly_means
SELECT site_id, ts, coalesce(n_readings, 0) AS n_readings,
       hourly_means.ground_pm25 AS sensor_pm25, modeled_pm25,
       coalesce(sensor_pm25, modeled_pm25) AS pm25,
       CASE WHEN sensor_pm25 IS NOT NULL THEN 'sensor'
            WHEN modeled_pm25 IS NOT NULL THEN 'modeled' ELSE 'none' END AS pm25_origin
FROM history LEFT JOIN hourly_means USING (site_id, ts)
