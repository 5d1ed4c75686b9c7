-- The newest version of every hour in the weather replies.
-- uses: decode_weather_hours
SELECT site_id, request_kind, ts, * EXCLUDE (site_id, request_kind, ts, fetched_at)
FROM decode_weather_hours
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY site_id, request_kind, ts)
