-- The hourly curve per site and date. The mean is rounded half to even in whole tenths.
-- uses: forecast_aligned
WITH days AS (
    SELECT site_id, ts::DATE AS forecast_date, count(*) AS n_hours,
           sum((predicted_aqi * 10)::BIGINT) AS tenths,
           max(predicted_aqi) AS max_aqi, min(predicted_aqi) AS min_aqi
    FROM forecast_aligned
    GROUP BY site_id, forecast_date
)
SELECT site_id, forecast_date, n_hours, round_even(tenths / n_hours, 0) / 10 AS avg_aqi,
       max_aqi, min_aqi
FROM days
