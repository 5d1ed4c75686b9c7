-- The history with each site's newest live row on its end.
-- uses: history, arrivals
WITH newest AS (
    SELECT * EXCLUDE (arrival_id) FROM arrivals
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY site_id)
),
ends AS (SELECT site_id, max(ts) AS last_ts FROM history GROUP BY site_id),
patches AS (SELECT newest.* FROM newest JOIN ends USING (site_id) WHERE ts >= last_ts)
SELECT *, 'stored' AS row_state FROM history ANTI JOIN patches USING (site_id, ts)
UNION ALL BY NAME
SELECT patches.*, history.rainfall, if(history.ts IS NULL, 'appended', 'patched') AS row_state
FROM patches LEFT JOIN history ON history.site_id = patches.site_id AND history.ts = patches.ts
