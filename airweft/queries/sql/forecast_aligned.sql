-- Every step from the prediction for the hour exactly one horizon before it.
-- uses: forecast_steps, score_history, category_scale
WITH predicted AS (
    SELECT steps.*, prediction IS NULL AS used_fallback,
           if(used_fallback, latest_aqi, greatest(prediction, 0)) AS value
    FROM forecast_steps AS steps
    LEFT JOIN score_history AS scores
           ON scores.site_id = steps.site_id AND scores.horizon_hours = steps.horizon_hours
          AND scores.ts = steps.ts - to_hours(steps.horizon_hours)
)
SELECT site_id, step, ts, horizon_hours,
       round_even(value * 10, 0) / 10 AS predicted_aqi,
       round_even(value / 2 * 100, 0) / 100 AS predicted_pm25,
       category, used_fallback
FROM predicted JOIN category_scale ON value > above AND value <= up_to
