-- The mean of each site's usable readings in every hour that has any.
SELECT site_id, date_trunc('hour', ts) AS ts,
       count(*) AS n_readings, avg(ground_pm25) AS ground_pm25
FROM sensor_readings
WHERE ts IS NOT NULL AND isfinite(ground_pm25)
GROUP BY 1, 2
