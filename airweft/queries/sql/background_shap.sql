-- Shapley values of the linear models against the mean of their horizon's labelled hours.
-- uses: scaled_values, horizon_targets
WITH background AS (
    SELECT horizon_hours, feature, favg(value) AS mean, favg(coefficient * scaled) AS mean_part
    FROM scaled_values SEMI JOIN horizon_targets USING (site_id, ts, horizon_hours)
    WHERE NOT has_trees
    GROUP BY horizon_hours, feature
),
parts AS (
    SELECT *, coefficient * (value - mean) / spread AS part
    FROM scaled_values JOIN background USING (horizon_hours, feature)
)
SELECT site_id, ts, horizon_hours, intercept + sum(mean_part) AS base_value,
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
FROM parts
GROUP BY site_id, ts, horizon_hours, intercept
