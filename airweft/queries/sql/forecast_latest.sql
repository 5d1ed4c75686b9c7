-- Every step from the prediction for the site's latest clean hour.
-- uses: forecast_steps, score_history, category_scale
WITH predicted AS (
    SELECT steps.*, greatest(prediction, 0) AS value
    FROM forecast_steps AS steps JOIN score_history AS scores USING (site_id, horizon_hours)
    WHERE scores.ts = latest_ts
)
SELECT site_id, step, ts, horizon_hours,
       round_even(value * 10, 0) / 10 AS predicted_aqi,
       round_even(value / 2 * 100, 0) / 100 AS predicted_pm25,
       category
FROM predicted JOIN category_scale ON value > above AND value <= up_to
