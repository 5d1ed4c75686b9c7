-- Pearson's coefficient per site and pair of seven measures.
-- uses: measure_values
WITH listed AS (
    SELECT *, list_position(['ground_pm25', 'temperature', 'humidity', 'wind_speed', 'pressure',
                             'modeled_pm25', 'modeled_pm10'], measure) AS place
    FROM measure_values
    WHERE place > 0
)
SELECT a.site_id, a.measure AS measure_a, b.measure AS measure_b,
       count(a.value + b.value) AS n_pairs,
       CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
                 AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM listed AS a JOIN listed AS b ON a.site_id = b.site_id AND a.ts = b.ts AND a.place < b.place
GROUP BY 1, 2, 3
