-- The archived hours with the mean of the nearby sensors, labelled with the provider's AQI.
-- uses: align_sources, locations_near_sites, decode_pm25_sensors, decode_measurements
WITH site_sensors AS (
    SELECT DISTINCT site_id, sensor_id
    FROM locations_near_sites JOIN decode_pm25_sensors USING (location_id)
),
ground AS (
    SELECT site_id, date_trunc('hour', ts) AS ts, avg(ground_pm25) AS ground_pm25
    FROM site_sensors JOIN decode_measurements USING (sensor_id)
    GROUP BY 1, 2
)
SELECT site_id, ts,
       temperature, humidity, wind_speed, pressure, rainfall, modeled_pm25, modeled_pm10, ozone,
       no2, nitric_oxide, so2, co, aqi, ground_pm25,
       hour(ts)::INT AS hour, day(ts)::INT AS day, (isodow(ts) - 1)::INT AS day_of_week,
       week(ts)::INT AS week_of_year, month(ts)::INT AS month,
       aqi - lag(aqi) OVER (PARTITION BY site_id ORDER BY ts) AS aqi_change_rate
FROM align_sources LEFT JOIN ground USING (site_id, ts)
