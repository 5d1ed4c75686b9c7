-- The hours of both newest forecasts that lie after the site's history.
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
),
ends AS (SELECT site_id, max(ts) AS last_ts FROM hourly_history GROUP BY site_id)
SELECT site_id, ts, temperature, humidity, wind_speed, pressure, modeled_pm25, modeled_pm10
FROM weather JOIN air USING (site_id, ts) JOIN ends USING (site_id)
WHERE ts > last_ts
