-- Each site's last filled hour that has an AQI, with the PM2.5 to show for it.
-- uses: fill_history_gaps
SELECT *, if(ground_pm25 = 0, modeled_pm25, ground_pm25) AS current_pm25
FROM fill_history_gaps
WHERE aqi IS NOT NULL
QUALIFY ts = max(ts) OVER (PARTITION BY site_id)
