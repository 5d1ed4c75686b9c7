-- The 72 steps after each site's latest clean hour, as far as their day has a model.
-- uses: aqi_features, aqi_models
WITH steps AS (
    SELECT site_id, max(ts) AS latest_ts, arg_max(aqi, ts) AS latest_aqi,
           unnest(range(1, 73))::INT AS step
    FROM aqi_features
    GROUP BY site_id
)
SELECT *, latest_ts + to_hours(step) AS ts, (24 * ceil(step / 24))::INT AS horizon_hours
FROM steps
WHERE horizon_hours IN (SELECT horizon_hours FROM aqi_models)
