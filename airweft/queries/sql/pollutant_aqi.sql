-- Each hour's particulate sub-indices and the larger of them.
-- uses: history, index_bands
SELECT *, greatest(pm25_index, pm10_index) AS composite_aqi
FROM (
    SELECT site_id, ts,
           CASE WHEN ground_pm25 > 500.4::DOUBLE THEN 500
                ELSE (SELECT round_even(slope * (ground_pm25 - low) + index_low, 0)
                      FROM index_bands
                      WHERE pollutant = 'pm25' AND ground_pm25 BETWEEN low AND high)
           END::INT AS pm25_index,
           CASE WHEN modeled_pm10 > 604::DOUBLE THEN 500
                ELSE (SELECT round_even(slope * (modeled_pm10 - low) + index_low, 0)
                      FROM index_bands
                      WHERE pollutant = 'pm10' AND modeled_pm10 BETWEEN low AND high)
           END::INT AS pm10_index
    FROM history
)
