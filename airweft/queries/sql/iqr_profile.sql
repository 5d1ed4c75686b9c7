-- Box-plot figures per site and measure.
-- uses: measure_values, describe_measures
WITH fenced AS (
    SELECT site_id, measure, value, q1, q3, q3 - q1 AS iqr,
           (q1 - 1.5 * iqr) - value > 1e-9 AS is_low, value - (q3 + 1.5 * iqr) > 1e-9 AS is_high
    FROM measure_values JOIN describe_measures USING (site_id, measure)
    WHERE value IS NOT NULL
)
SELECT site_id, measure, q1, q3, iqr,
       min(value) FILTER (NOT is_low) AS whisker_low,
       max(value) FILTER (NOT is_high) AS whisker_high,
       count(*) FILTER (is_low) AS n_low, count(*) FILTER (is_high) AS n_high
FROM fenced
GROUP BY site_id, measure, q1, q3, iqr
