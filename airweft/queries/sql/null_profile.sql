-- Missing and valid values per site and measure.
-- uses: measure_values
SELECT site_id, measure, count(*) - count(value) AS n_missing, count(value) AS n_valid,
       100 * n_missing / count(*) AS missing_percent
FROM measure_values
GROUP BY site_id, measure
