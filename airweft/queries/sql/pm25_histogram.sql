-- Measured PM2.5 per site in 60 bins of equal width.
-- uses: history
WITH measured AS (SELECT site_id, ground_pm25 AS value FROM history WHERE ground_pm25 IS NOT NULL),
ranges AS (
    SELECT site_id,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM measured
    GROUP BY site_id
),
counts AS (
    SELECT site_id, least(floor(60 * (value - low) / (high - low) + 1e-9), 59)::INT AS bin_number,
           count(*) AS n
    FROM measured JOIN ranges USING (site_id)
    GROUP BY site_id, bin_number
),
bins AS (SELECT *, unnest(range(60))::INT AS bin_number FROM ranges)
SELECT site_id, bin_number,
       low + bin_number * (high - low) / 60 AS bin_low,
       low + (bin_number + 1) * (high - low) / 60 AS bin_high,
       coalesce(n, 0) AS n_values
FROM bins LEFT JOIN counts USING (site_id, bin_number)
