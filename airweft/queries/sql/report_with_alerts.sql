-- The headline figures of each site's report, with its alerts and the state of its last hour.
-- uses: publish_forecast_report
SELECT report.*, severity,
       (SELECT count(*) FROM forecast_latest
        WHERE site_id = report.site_id AND predicted_aqi > 100)::INT AS alert_hours,
       (SELECT max_by(row_state, ts) FROM history WHERE site_id = report.site_id) AS row_state
FROM publish_forecast_report AS report JOIN latest_snapshot USING (site_id)
