-- The headline figures of each site's report on the refreshed and patched history.
-- applies: report_with_alerts to live_history as history
SELECT site_id, site_name, region_name, country_name,
       CASE WHEN row_state != 'stored' THEN row_state
            WHEN site_id IN (SELECT site_id FROM live_rows) THEN 'ignored'
            ELSE 'none' END AS live_state,
       ts, aqi, category, severity, pm25, pm10, trend_points, forecast_hours, alert_hours,
       aqi_24h, aqi_48h, aqi_72h, rmse_24h, rmse_48h, rmse_72h, driver_24h, driver_48h, driver_72h,
       model_note
FROM applied
