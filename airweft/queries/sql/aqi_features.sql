-- The 17 features of every hour that has an AQI.
-- uses: fill_history_gaps
WITH derived AS (
    SELECT *,
           hour(ts)::INT AS hour, day(ts)::INT AS day, (isodow(ts) - 1)::INT AS day_of_week,
           week(ts)::INT AS week_of_year, month(ts)::INT AS month,
           coalesce(lag(aqi) OVER series, aqi) AS aqi_lag_1,
           coalesce(lag(aqi) OVER series - lag(aqi, 2) OVER series, 0) AS aqi_change_rate
    FROM fill_history_gaps
    WINDOW series AS (PARTITION BY site_id ORDER BY ts)
)
SELECT site_id, ts, aqi,
       nitric_oxide, temperature, humidity, aqi_change_rate, so2, co, modeled_pm10, day_of_week,
       month, pressure, no2, ozone, hour, week_of_year, modeled_pm25, day, aqi_lag_1
FROM derived
WHERE aqi IS NOT NULL
