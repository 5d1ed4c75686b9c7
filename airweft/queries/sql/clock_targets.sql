-- Every hour with an AQI, labelled with the AQI exactly 24, 48 and 72 hours later.
-- uses: history
SELECT now.site_id, now.ts, horizon_hours, now.aqi, later.ts AS target_ts, later.aqi AS target_aqi
FROM (SELECT *, unnest([24, 48, 72]) AS horizon_hours FROM history) AS now
JOIN history AS later ON later.site_id = now.site_id AND later.ts = now.ts + to_hours(horizon_hours)
WHERE now.aqi IS NOT NULL AND later.aqi IS NOT NULL
