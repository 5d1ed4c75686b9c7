-- The features of the history CSV files.
-- applies: aqi_features to read_history_files as history
SELECT * FROM applied
