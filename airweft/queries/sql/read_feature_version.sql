-- What three requests for training data are served, per site.
-- uses: aqi_features, stream_feature_table, read_history_files
SELECT request, site_id, served_from,
       count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, avg(aqi) AS mean_aqi
FROM (
    SELECT 'existing' AS request, 'v1' AS served_from, site_id, ts, aqi FROM aqi_features
    UNION ALL
    SELECT 'absent_version', 'v2', site_id, ts, aqi FROM stream_feature_table
    UNION ALL
    SELECT 'absent_table', 'csv', site_id, ts, aqi FROM read_history_files
)
GROUP BY request, site_id, served_from
