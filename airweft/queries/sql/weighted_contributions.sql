-- Each scaled feature times the model's coefficient, else its importance.
-- uses: scaled_values
SELECT site_id, ts, horizon_hours, if(has_trees, 'importance', 'coefficient') AS basis,
       max(part) FILTER (feature = 'nitric_oxide') AS nitric_oxide,
       max(part) FILTER (feature = 'temperature') AS temperature,
       max(part) FILTER (feature = 'humidity') AS humidity,
       max(part) FILTER (feature = 'aqi_change_rate') AS aqi_change_rate,
       max(part) FILTER (feature = 'so2') AS so2,
       max(part) FILTER (feature = 'co') AS co,
       max(part) FILTER (feature = 'modeled_pm10') AS modeled_pm10,
       max(part) FILTER (feature = 'day_of_week') AS day_of_week,
       max(part) FILTER (feature = 'month') AS month,
       max(part) FILTER (feature = 'pressure') AS pressure,
       max(part) FILTER (feature = 'no2') AS no2,
       max(part) FILTER (feature = 'ozone') AS ozone,
       max(part) FILTER (feature = 'hour') AS hour,
       max(part) FILTER (feature = 'week_of_year') AS week_of_year,
       max(part) FILTER (feature = 'modeled_pm25') AS modeled_pm25,
       max(part) FILTER (feature = 'day') AS day,
       max(part) FILTER (feature = 'aqi_lag_1') AS aqi_lag_1
FROM (SELECT *, scaled * coalesce(coefficient, importance, 0) AS part FROM scaled_values)
GROUP BY site_id, ts, horizon_hours, has_trees
