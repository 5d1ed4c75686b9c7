-- Each hour's AQI category and health guidance.
-- uses: history, category_scale
SELECT site_id, ts, aqi, coalesce(category, 'Unknown') AS category, guidance
FROM history LEFT JOIN category_scale ON aqi > above AND aqi <= up_to
