-- Each site's latest AQI and its movement over 24 hours, on whole points.
-- uses: trailing_day, category_scale
WITH points AS (SELECT site_id, ts, round_even(aqi, 0)::BIGINT AS aqi FROM trailing_day),
stats AS (
    SELECT site_id, max(ts) AS latest_ts, arg_max(aqi, ts) AS latest_aqi,
           arg_min(aqi, ts) AS first_aqi, count(aqi) AS n_points,
           coalesce(trunc(avg(aqi)), 0)::BIGINT AS avg_aqi,
           coalesce(min(aqi), 0) AS min_aqi, coalesce(max(aqi), 0) AS max_aqi
    FROM (SELECT DISTINCT site_id FROM hourly_history) LEFT JOIN points USING (site_id)
    GROUP BY site_id
)
SELECT site_id, latest_ts, latest_aqi, coalesce(category, 'Unknown') AS category,
       n_points, avg_aqi, min_aqi, max_aqi,
       if(n_points > 1, 100 * (latest_aqi - first_aqi) / if(first_aqi = 0, 1, first_aqi), NULL)
           AS change_percent
FROM stats LEFT JOIN category_scale ON latest_aqi > above AND latest_aqi <= up_to
