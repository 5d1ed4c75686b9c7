-- The current row of every hourly run.
-- uses: decode_weather_hours, decode_air_hours, station_replies
WITH weather AS (
    SELECT *, date_trunc('hour', fetched_at) AS run_hour FROM decode_weather_hours
    WHERE request_kind = 'current'
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY site_id, run_hour)
),
air AS (
    SELECT *, date_trunc('hour', fetched_at) AS run_hour FROM decode_air_hours
    WHERE request_kind = 'current'
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY site_id, run_hour)
),
current_weather AS (
    SELECT * FROM weather SEMI JOIN air USING (site_id, run_hour)
    QUALIFY row_number() OVER (PARTITION BY site_id, run_hour ORDER BY ts <> run_hour, ts DESC) = 1
),
stations AS (
    SELECT site_id, date_trunc('hour', fetched_at) AS run_hour,
           TRY_CAST((reply -> '$.data.iaqi.pm25.v')::VARCHAR AS DOUBLE) AS reading
    FROM station_replies
    WHERE is_ok
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY site_id, run_hour)
)
SELECT site_id, run_hour, ts,
       temperature, humidity, wind_speed, pressure, rainfall, modeled_pm25, modeled_pm10, ozone,
       no2, nitric_oxide, so2, co,
       coalesce(aqi, modeled_pm25) AS aqi, coalesce(reading, modeled_pm25) AS ground_pm25
FROM current_weather
LEFT JOIN air USING (site_id, run_hour, ts)
LEFT JOIN stations USING (site_id, run_hour)
