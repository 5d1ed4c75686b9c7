-- The errors of the provider's AQI forecasts, per site and day of lead time.
-- uses: decode_air_hours, history
WITH pairs AS (
    SELECT site_id, ceil((epoch_us(ts) - epoch_us(fetched_at)) / 86400e6)::INT AS lead_day,
           history.aqi - forecast.aqi AS error
    FROM decode_air_hours AS forecast JOIN history USING (site_id, ts)
    WHERE request_kind = 'forecast' AND ts > fetched_at AND error IS NOT NULL
)
SELECT site_id, lead_day, count(*) AS n_pairs,
       avg(error) AS mean_error, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM pairs
GROUP BY site_id, lead_day
