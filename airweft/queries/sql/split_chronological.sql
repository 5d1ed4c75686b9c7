-- The labelled hours, with the last 15% of each site and horizon as test rows.
-- uses: horizon_targets
SELECT site_id, ts, horizon_hours, target_aqi,
       row_number() OVER (PARTITION BY site_id, horizon_hours ORDER BY ts)
           > 85 * count(*) OVER (PARTITION BY site_id, horizon_hours) // 100 AS is_test
FROM horizon_targets
