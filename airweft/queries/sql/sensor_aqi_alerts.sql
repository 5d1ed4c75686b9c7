-- Every hour whose sensor mean has an unhealthy index.
-- uses: hourly_means, index_bands, category_scale
WITH indexed AS (
    SELECT *,
           CASE WHEN mean > 500.4::DOUBLE THEN 500
                ELSE (SELECT round_even(slope * (mean - low) + index_low, 0) FROM index_bands
                      WHERE pollutant = 'pm25' AND mean BETWEEN low AND high)
           END::INT AS aqi
    FROM (SELECT *, round(ground_pm25, 6) AS mean FROM hourly_means)
)
SELECT site_id, ts, n_readings, ground_pm25, aqi, category, severity,
       printf('AQI alert: %s conditions detected (AQI = %.1f).',
              category, round_even(aqi::DOUBLE * 10, 0) / 10) AS message
FROM indexed JOIN category_scale ON aqi > above AND aqi <= up_to
WHERE aqi > 100
