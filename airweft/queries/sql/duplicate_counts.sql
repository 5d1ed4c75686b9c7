-- Rows and full repeats per table and site.
SELECT table_name, site_id, sum(copies)::BIGINT AS n_rows, n_rows - count(*) AS n_duplicates
FROM (
    SELECT 'hourly_history' AS table_name, *, count(*) AS copies FROM hourly_history GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sensor_readings' AS table_name, *, count(*) AS copies FROM sensor_readings GROUP BY ALL
)
GROUP BY table_name, site_id
