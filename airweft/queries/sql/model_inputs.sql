-- One row per AQI model and feature.
-- uses: aqi_models
SELECT horizon_hours, intercept, has_trees,
       generate_subscripts(inputs, 1) AS place, unnest(inputs, recursive := true)
FROM aqi_models
