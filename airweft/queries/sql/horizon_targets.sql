-- Every hour with an AQI, labelled with the AQI 24, 48 and 72 such rows later.
-- uses: history
WITH numbered AS (
    SELECT site_id, ts, aqi, row_number() OVER (PARTITION BY site_id ORDER BY ts) AS place
    FROM history
    WHERE aqi IS NOT NULL
)
SELECT now.site_id, now.ts, horizon_hours, now.aqi, later.ts AS target_ts, later.aqi AS target_aqi
FROM (SELECT *, unnest([24, 48, 72]) AS horizon_hours FROM numbered) AS now
JOIN numbered AS later ON later.site_id = now.site_id AND later.place = now.place + horizon_hours
