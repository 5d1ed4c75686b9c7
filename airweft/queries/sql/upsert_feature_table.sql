-- The features of the history, upserted with those after all live rows.
-- uses: aqi_features, stream_feature_table
WITH changes AS (SELECT * FROM stream_feature_table EXCEPT SELECT * FROM aqi_features)
SELECT *, 'inserted' AS row_state FROM changes ANTI JOIN aqi_features USING (site_id, ts)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN aqi_features USING (site_id, ts)
UNION ALL
SELECT *, 'unchanged' FROM aqi_features ANTI JOIN changes USING (site_id, ts)
