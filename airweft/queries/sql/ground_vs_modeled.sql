-- The errors of modeled PM2.5 against the sensors, per site.
-- uses: attach_ground
SELECT site_id, count(*) AS n_hours,
       avg(sensor_pm25) AS mean_sensor, avg(modeled_pm25) AS mean_modeled,
       avg(error) AS mean_error, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM (SELECT *, sensor_pm25 - modeled_pm25 AS error FROM attach_ground)
WHERE error IS NOT NULL
GROUP BY site_id
