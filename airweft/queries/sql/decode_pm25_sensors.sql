-- The PM2.5 sensors of every location.
-- uses: locations
SELECT DISTINCT location_id, (sensor ->> '$.id')::BIGINT AS sensor_id,
       location_name, latitude, longitude
FROM (SELECT *, unnest(sensors) AS sensor FROM locations)
WHERE (sensor ->> '$.parameter.name') = 'pm25' AND sensor_id IS NOT NULL
