-- Each site's ten nearest locations within 25 km, which is less than 0.23 degrees of latitude.
-- uses: locations
WITH distances AS (
    SELECT site_id, location_id, location_name,
           2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(l.latitude - s.latitude) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(l.latitude))
                 * pow(sin(radians(l.longitude - s.longitude) / 2), 2)))) AS distance_m
    FROM sites AS s
    JOIN locations AS l ON l.latitude BETWEEN s.latitude - 0.23 AND s.latitude + 0.23
    WHERE abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
      AND abs(l.latitude) <= 90 AND abs(l.longitude) <= 180
)
SELECT *, (row_number() OVER (PARTITION BY site_id ORDER BY distance_m, location_id))::INT
              AS distance_rank
FROM distances
WHERE distance_m <= 25000
QUALIFY distance_rank <= 10
