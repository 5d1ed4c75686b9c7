-- The features after all hourly runs.
-- applies: aqi_features to refreshed_history as history
SELECT * FROM applied
