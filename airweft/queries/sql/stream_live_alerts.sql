-- Every live row with unhealthy air.
-- uses: arrivals, category_scale
SELECT arrival_id, site_id, ts, aqi, category, severity,
       printf('AQI alert: %s conditions detected (AQI = %.1f).',
              category, round_even(aqi::DOUBLE * 10, 0) / 10) AS message
FROM arrivals JOIN category_scale ON aqi > above AND aqi <= up_to
WHERE aqi > 100
