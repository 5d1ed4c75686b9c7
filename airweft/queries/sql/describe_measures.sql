-- Summary statistics per site and measure.
-- uses: measure_values
SELECT site_id, measure, count(value) AS n_values, avg(value) AS mean_value,
       stddev_samp(value) AS std_dev, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM measure_values
GROUP BY site_id, measure
