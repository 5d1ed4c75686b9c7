-- The forecast at 24, 48 and 72 hours, with its model and what drives it.
-- uses: forecast_latest, rank_drivers, aqi_models
WITH listed AS (
    SELECT site_id, horizon_hours, string_agg(display_name, '|' ORDER BY driver_rank) AS drivers
    FROM rank_drivers
    GROUP BY site_id, horizon_hours
)
SELECT site_id, horizon_hours, 'Day ' || horizon_hours // 24 AS day_label, ts,
       predicted_aqi, predicted_pm25, model_name, round_even(rmse * 10, 0) / 10 AS rmse_aqi, drivers
FROM forecast_latest
JOIN listed USING (site_id, horizon_hours)
JOIN aqi_models USING (horizon_hours)
WHERE step IN (24, 48, 72)
