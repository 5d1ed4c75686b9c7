-- The first 72 hours after the fetch in each site's newest forecast.
-- uses: decode_weather_hours, decode_air_hours
WITH weather AS (
    SELECT * FROM decode_weather_hours
    WHERE request_kind = 'forecast'
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY site_id)
),
air AS (
    SELECT * FROM decode_air_hours
    WHERE request_kind = 'forecast'
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY site_id)
)
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY ts))::INT AS step, ts,
       temperature, humidity, wind_speed, pressure, rainfall, modeled_pm25, modeled_pm10, ozone,
       no2, nitric_oxide, so2, co, aqi
FROM weather LEFT JOIN air USING (site_id, ts)
WHERE ts > weather.fetched_at AND site_id IN (SELECT site_id FROM air)
QUALIFY step <= 72
