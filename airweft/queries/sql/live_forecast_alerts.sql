-- The forecast with its alerts, after each site's newest live row.
-- uses: category_scale
-- applies: forecast_latest to patch_latest as history
SELECT applied.*, severity,
       if(predicted_aqi > 100, printf('AQI alert: %s conditions detected (AQI = %.1f).',
                                      scale.category, predicted_aqi), NULL) AS message
FROM applied
JOIN category_scale AS scale ON predicted_aqi > above AND predicted_aqi <= up_to
