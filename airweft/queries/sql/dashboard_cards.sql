-- Each site's forecast days as a dashboard words them.
-- uses: forecast_checkpoints, rank_drivers, trend_stats, category_scale
WITH strongest AS (
    SELECT site_id, horizon_hours,
           max(worded) FILTER (is_top_increase) AS top_increase,
           max(worded) FILTER (is_top_decrease) AS top_decrease
    FROM (SELECT *, printf('%s (%+.2f)', display_name, contribution) AS worded FROM rank_drivers)
    GROUP BY site_id, horizon_hours
),
trends AS (SELECT site_id, round_even(change_percent * 10, 0) / 10 AS change FROM trend_stats)
SELECT site_id, day_label AS day, aqi, category, guidance, top_increase, top_decrease,
       printf('%s%.1f%% over last 24h',
              CASE sign(change) WHEN 1 THEN '+' WHEN -1 THEN '-' ELSE '' END, abs(change)) AS trend
FROM (SELECT *, round_even(predicted_aqi, 0)::BIGINT AS aqi FROM forecast_checkpoints)
JOIN strongest USING (site_id, horizon_hours)
JOIN trends USING (site_id)
JOIN category_scale ON aqi > above AND aqi <= up_to
