-- Each site's latest clean hour.
-- uses: aqi_features
SELECT * FROM aqi_features QUALIFY ts = max(ts) OVER (PARTITION BY site_id)
