-- Row count and time range per table and site.
SELECT table_name, site_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'hourly_history' AS table_name, site_id, ts FROM hourly_history
    UNION ALL SELECT 'live_rows', site_id, ts FROM live_rows
    UNION ALL SELECT 'sensor_readings', site_id, ts FROM sensor_readings
)
GROUP BY table_name, site_id
