-- Each site's current AQI and alert, its newest live row included.
-- uses: category_scale
-- applies: latest_hour to patch_latest as history
SELECT site_id, ts, aqi, current_pm25 AS pm25, category, severity,
       if(aqi > 100, printf('AQI alert: %s conditions detected (AQI = %.1f).',
                            category, round_even(aqi * 10, 0) / 10), NULL) AS message
FROM applied JOIN category_scale ON aqi > above AND aqi <= up_to
