-- The AQI features with one row per hour and feature.
-- uses: aqi_features
SELECT * FROM (SELECT * EXCLUDE (aqi) FROM aqi_features)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (site_id, ts))))
