-- The headline figures of each site's report.
-- uses: latest_snapshot, trailing_day, forecast_latest, forecast_checkpoints, aqi_models
WITH days AS (
    SELECT site_id,
           max(predicted_aqi) FILTER (horizon_hours = 24) AS aqi_24h,
           max(predicted_aqi) FILTER (horizon_hours = 48) AS aqi_48h,
           max(predicted_aqi) FILTER (horizon_hours = 72) AS aqi_72h,
           max(rmse_aqi) FILTER (horizon_hours = 24) AS rmse_24h,
           max(rmse_aqi) FILTER (horizon_hours = 48) AS rmse_48h,
           max(rmse_aqi) FILTER (horizon_hours = 72) AS rmse_72h,
           max(display_name) FILTER (horizon_hours = 24) AS driver_24h,
           max(display_name) FILTER (horizon_hours = 48) AS driver_48h,
           max(display_name) FILTER (horizon_hours = 72) AS driver_72h
    FROM forecast_checkpoints JOIN rank_drivers USING (site_id, horizon_hours)
    WHERE driver_rank = 1
    GROUP BY site_id
),
notes AS (
    SELECT horizon_hours,
           'D' || horizon_hours // 24 || ': '
               || array_to_string([upper(word[1]) || lower(word[2:])
                                   FOR word IN regexp_split_to_array(model_name, '[_ ]')], ' ')
               AS note
    FROM aqi_models
)
SELECT site_id, site_name, region_name, country_name, ts, aqi, category, pm25, pm10,
       (SELECT count(*) FROM trailing_day WHERE site_id = now.site_id)::INT AS trend_points,
       (SELECT count(*) FROM forecast_latest WHERE site_id = now.site_id)::INT AS forecast_hours,
       days.* EXCLUDE (site_id),
       (SELECT coalesce(string_agg(note, ', ' ORDER BY horizon_hours), '') FROM notes) AS model_note
FROM latest_snapshot AS now LEFT JOIN sites USING (site_id) LEFT JOIN days USING (site_id)
