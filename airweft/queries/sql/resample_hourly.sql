-- Hourly means on an unbroken clock.
-- uses: hourly_means
WITH clock AS (
    SELECT site_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM hourly_means
    GROUP BY site_id
)
SELECT site_id, ts, coalesce(n_readings, 0) AS n_readings, ground_pm25
FROM clock LEFT JOIN hourly_means USING (site_id, ts)
