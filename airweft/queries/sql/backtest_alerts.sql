-- Each forecast beside the AQI that followed, counted by which of the two raises an alert.
-- uses: score_history, history, category_scale
WITH pairs AS (
    SELECT scored.site_id, horizon_hours, aqi,
           round_even(greatest(prediction, 0) * 10, 0) / 10 AS forecast
    FROM score_history AS scored
    JOIN history ON history.site_id = scored.site_id
                AND history.ts = scored.ts + to_hours(horizon_hours)
    WHERE aqi IS NOT NULL
)
SELECT site_id, horizon_hours, count(*) AS n_pairs,
       count(*) FILTER (forecast > 100 AND aqi > 100) AS hits,
       count(*) FILTER (forecast <= 100 AND aqi > 100) AS misses,
       count(*) FILTER (forecast > 100 AND aqi <= 100) AS false_alarms,
       count(*) FILTER (forecast <= 100 AND aqi <= 100) AS quiet_hours,
       count(*) FILTER (foreseen.severity = seen.severity) AS severity_matches,
       hits / nullif(hits + misses, 0) AS hit_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM pairs
JOIN category_scale AS foreseen ON forecast > foreseen.above AND forecast <= foreseen.up_to
JOIN category_scale AS seen ON aqi > seen.above AND aqi <= seen.up_to
GROUP BY site_id, horizon_hours
