-- The features after all live rows.
-- applies: aqi_features to merge_live_rows as history
SELECT * FROM applied
