-- The AQI of each site's last 24 hours.
-- uses: history
SELECT site_id, ts, round_even(aqi * 10, 0) / 10 AS aqi
FROM history
WHERE aqi IS NOT NULL
QUALIFY ts >= max(ts) OVER (PARTITION BY site_id) - INTERVAL 24 HOUR
