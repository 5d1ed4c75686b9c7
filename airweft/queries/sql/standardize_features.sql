-- The rows labelled one day ahead, scaled by the statistics of the training rows.
-- uses: feature_values, split_chronological
WITH labelled AS (
    SELECT * FROM split_chronological JOIN feature_values USING (site_id, ts)
    WHERE horizon_hours = 24
),
scaler AS (
    SELECT feature, favg(value) AS center,
           if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM labelled
    WHERE NOT is_test
    GROUP BY feature
)
SELECT site_id, ts, is_test, target_aqi,
       max(scaled) FILTER (feature = 'nitric_oxide') AS nitric_oxide,
       max(scaled) FILTER (feature = 'temperature') AS temperature,
       max(scaled) FILTER (feature = 'humidity') AS humidity,
       max(scaled) FILTER (feature = 'aqi_change_rate') AS aqi_change_rate,
       max(scaled) FILTER (feature = 'so2') AS so2,
       max(scaled) FILTER (feature = 'co') AS co,
       max(scaled) FILTER (feature = 'modeled_pm10') AS modeled_pm10,
       max(scaled) FILTER (feature = 'day_of_week') AS day_of_week,
       max(scaled) FILTER (feature = 'month') AS month,
       max(scaled) FILTER (feature = 'pressure') AS pressure,
       max(scaled) FILTER (feature = 'no2') AS no2,
       max(scaled) FILTER (feature = 'ozone') AS ozone,
       max(scaled) FILTER (feature = 'hour') AS hour,
       max(scaled) FILTER (feature = 'week_of_year') AS week_of_year,
       max(scaled) FILTER (feature = 'modeled_pm25') AS modeled_pm25,
       max(scaled) FILTER (feature = 'day') AS day,
       max(scaled) FILTER (feature = 'aqi_lag_1') AS aqi_lag_1
FROM (SELECT *, (value - center) / spread AS scaled FROM labelled JOIN scaler USING (feature))
GROUP BY site_id, ts, is_test, target_aqi
