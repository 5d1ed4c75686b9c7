-- Shapley values by their definition. Each leaf is a game of the features on its path: a known one
-- contributes the factor 1 or 0, an unknown one its share of the cover.
-- uses: leaf_boxes, leaf_matches, aqi_models
WITH coalitions AS (
    SELECT *, unnest(range(1 << n_features)) AS known
    FROM (SELECT *, unnest(range(1 << n_features)) AS matches FROM leaf_boxes)
),
gains AS (
    SELECT horizon_hours, tree, leaf, own.feature, matches,
           own.leaf_value * (if(matches & own.flag > 0, 1, 0) - own.share)
           * product(if((known | own.flag) & other.flag > 0, 1, other.share))
           * gamma(bit_count(known) + 1) * gamma(own.n_features - bit_count(known))
           / gamma(own.n_features + 1) AS gain
    FROM coalitions AS own JOIN leaf_boxes AS other USING (horizon_hours, tree, leaf)
    WHERE known & own.flag = 0 AND known & matches = known
    GROUP BY horizon_hours, tree, leaf, own.feature, matches, known,
             own.leaf_value, own.flag, own.share, own.n_features
),
credits AS (
    SELECT horizon_hours, tree, leaf, matches,
           sum(if(feature = 'nitric_oxide', gain, 0)) AS nitric_oxide,
           sum(if(feature = 'temperature', gain, 0)) AS temperature,
           sum(if(feature = 'humidity', gain, 0)) AS humidity,
           sum(if(feature = 'aqi_change_rate', gain, 0)) AS aqi_change_rate,
           sum(if(feature = 'so2', gain, 0)) AS so2,
           sum(if(feature = 'co', gain, 0)) AS co,
           sum(if(feature = 'modeled_pm10', gain, 0)) AS modeled_pm10,
           sum(if(feature = 'day_of_week', gain, 0)) AS day_of_week,
           sum(if(feature = 'month', gain, 0)) AS month,
           sum(if(feature = 'pressure', gain, 0)) AS pressure,
           sum(if(feature = 'no2', gain, 0)) AS no2,
           sum(if(feature = 'ozone', gain, 0)) AS ozone,
           sum(if(feature = 'hour', gain, 0)) AS hour,
           sum(if(feature = 'week_of_year', gain, 0)) AS week_of_year,
           sum(if(feature = 'modeled_pm25', gain, 0)) AS modeled_pm25,
           sum(if(feature = 'day', gain, 0)) AS day,
           sum(if(feature = 'aqi_lag_1', gain, 0)) AS aqi_lag_1
    FROM gains
    GROUP BY horizon_hours, tree, leaf, matches
),
bases AS (
    SELECT horizon_hours, intercept + sum(mean) AS base_value
    FROM (SELECT horizon_hours, leaf_value * product(share) AS mean FROM leaf_boxes
          GROUP BY horizon_hours, tree, leaf, leaf_value)
    JOIN aqi_models USING (horizon_hours)
    GROUP BY horizon_hours, intercept
)
SELECT site_id, ts, horizon_hours, base_value,
       sum(COLUMNS(* EXCLUDE (site_id, ts, horizon_hours, tree, leaf, matches, base_value)))
FROM leaf_matches
JOIN credits USING (horizon_hours, tree, leaf, matches)
JOIN bases USING (horizon_hours)
GROUP BY site_id, ts, horizon_hours, base_value
