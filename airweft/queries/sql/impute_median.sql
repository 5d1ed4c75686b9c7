-- The history with each missing measure replaced by the site's median.
-- uses: measure_values
WITH imputed AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY site_id, measure)) AS filled
    FROM measure_values
)
SELECT site_id, ts,
       max(filled) FILTER (measure = 'temperature') AS temperature,
       max(filled) FILTER (measure = 'humidity') AS humidity,
       max(filled) FILTER (measure = 'wind_speed') AS wind_speed,
       max(filled) FILTER (measure = 'pressure') AS pressure,
       max(filled) FILTER (measure = 'rainfall') AS rainfall,
       max(filled) FILTER (measure = 'modeled_pm25') AS modeled_pm25,
       max(filled) FILTER (measure = 'modeled_pm10') AS modeled_pm10,
       max(filled) FILTER (measure = 'ozone') AS ozone,
       max(filled) FILTER (measure = 'no2') AS no2,
       max(filled) FILTER (measure = 'nitric_oxide') AS nitric_oxide,
       max(filled) FILTER (measure = 'so2') AS so2,
       max(filled) FILTER (measure = 'co') AS co,
       max(filled) FILTER (measure = 'aqi') AS aqi,
       max(filled) FILTER (measure = 'ground_pm25') AS ground_pm25,
       (count(filled) - count(value))::INT AS n_imputed
FROM imputed
GROUP BY site_id, ts
