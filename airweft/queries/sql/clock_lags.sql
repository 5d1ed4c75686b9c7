-- Each hour's AQI beside that of exactly 1, 24, 48 and 72 hours earlier.
-- uses: history
SELECT site_id, ts, aqi,
       (SELECT aqi FROM history AS past
        WHERE past.site_id = now.site_id AND past.ts = now.ts - INTERVAL 1 HOUR) AS aqi_1h_ago,
       (SELECT aqi FROM history AS past
        WHERE past.site_id = now.site_id AND past.ts = now.ts - INTERVAL 24 HOUR) AS aqi_24h_ago,
       (SELECT aqi FROM history AS past
        WHERE past.site_id = now.site_id AND past.ts = now.ts - INTERVAL 48 HOUR) AS aqi_48h_ago,
       (SELECT aqi FROM history AS past
        WHERE past.site_id = now.site_id AND past.ts = now.ts - INTERVAL 72 HOUR) AS aqi_72h_ago
FROM history AS now
