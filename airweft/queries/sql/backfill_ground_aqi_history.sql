-- The backfilled hours, labelled with the index of measured PM2.5.
-- uses: backfill_history, index_bands
SELECT site_id, ts,
       temperature, humidity, wind_speed, pressure, rainfall, modeled_pm25, modeled_pm10, ozone,
       no2, so2, co, ground_pm25, hour, day_of_week, month,
       CASE WHEN mean > 500.4::DOUBLE THEN 500
            ELSE (SELECT round_even(slope * (mean - low) + index_low, 0) FROM index_bands
                  WHERE pollutant = 'pm25' AND mean BETWEEN low AND high)
       END::INT AS aqi
FROM (SELECT *, round(ground_pm25, 6) AS mean FROM backfill_history)
