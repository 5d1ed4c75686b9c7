-- The backfilled hours, labelled with measured PM2.5, its change and its lags.
-- uses: backfill_history
SELECT site_id, ts, temperature, humidity, wind_speed, pressure, modeled_pm25, modeled_pm10,
       ground_pm25, hour, day_of_week, month,
       coalesce(ground_pm25 - lag(ground_pm25) OVER series, 0) AS aqi_change_rate,
       lag(ground_pm25) OVER series AS pm25_lag_1,
       lag(ground_pm25, 24) OVER series AS pm25_lag_24
FROM backfill_history
WINDOW series AS (PARTITION BY site_id ORDER BY ts)
