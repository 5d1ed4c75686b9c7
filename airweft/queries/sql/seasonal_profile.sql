-- Mean measured PM2.5 per site by hour of day and by month.
-- uses: history
SELECT site_id, period, period_value::INT AS period_value,
       count(ground_pm25) AS n_values, avg(ground_pm25) AS mean_pm25
FROM (
    SELECT site_id, 'hour' AS period, hour(ts) AS period_value, ground_pm25 FROM history
    UNION ALL SELECT site_id, 'month', month(ts), ground_pm25 FROM history
)
GROUP BY 1, 2, 3
