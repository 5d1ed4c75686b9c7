-- Archived weather and air quality by UTC hour, each side from its newest payload.
-- uses: decode_weather_hours, decode_air_hours
WITH weather AS (
    SELECT * FROM decode_weather_hours
    WHERE request_kind = 'archive'
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY site_id, ts)
),
air AS (
    SELECT * FROM decode_air_hours
    WHERE request_kind = 'archive'
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY site_id, ts)
)
SELECT site_id, ts,
       weather.payload_id IS NOT NULL AS has_weather, air.payload_id IS NOT NULL AS has_air,
       temperature, humidity, wind_speed, pressure, rainfall, modeled_pm25, modeled_pm10, ozone,
       no2, nitric_oxide, so2, co, aqi
FROM weather FULL JOIN air USING (site_id, ts)
