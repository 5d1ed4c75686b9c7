-- The second provider's weather and pollution per fetch.
WITH replies AS (
    SELECT fetch_id, site_id,
           (CASE WHEN json_valid(weather_body) THEN weather_body END)::JSON AS sky,
           (CASE WHEN json_valid(pollution_body) THEN pollution_body END)::JSON
               -> '$.list[0]' AS air
    FROM (SELECT DISTINCT * FROM condition_payloads)
)
SELECT fetch_id, site_id,
       sky ->> '$.name' AS place_name,
       sky ->> '$.sys.country' AS country_code,
       TRY_CAST((sky -> '$.main.temp')::VARCHAR AS DOUBLE) AS temperature,
       TRY_CAST((sky -> '$.main.feels_like')::VARCHAR AS DOUBLE) AS feels_like,
       TRY_CAST((sky -> '$.main.humidity')::VARCHAR AS DOUBLE) AS humidity,
       TRY_CAST((sky -> '$.main.pressure')::VARCHAR AS DOUBLE) AS pressure,
       TRY_CAST((sky -> '$.wind.speed')::VARCHAR AS DOUBLE) AS wind_speed,
       array_to_string([upper(word[1]) || lower(word[2:])
                        FOR word IN string_split(sky ->> '$.weather[0].description', ' ')],
                       ' ') AS conditions,
       TRY_CAST((air -> '$.main.aqi')::VARCHAR AS INT) AS aqi_level,
       CASE aqi_level WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate'
                      WHEN 4 THEN 'Poor' WHEN 5 THEN 'Very Poor' ELSE 'Unknown' END AS level_name,
       TRY_CAST((air -> '$.components.pm2_5')::VARCHAR AS DOUBLE) AS pm25,
       TRY_CAST((air -> '$.components.pm10')::VARCHAR AS DOUBLE) AS pm10,
       TRY_CAST((air -> '$.components.co')::VARCHAR AS DOUBLE) AS co,
       TRY_CAST((air -> '$.components.no2')::VARCHAR AS DOUBLE) AS no2,
       TRY_CAST((air -> '$.components.o3')::VARCHAR AS DOUBLE) AS ozone,
       TRY_CAST((air -> '$.components.so2')::VARCHAR AS DOUBLE) AS so2,
       TRY_CAST((air -> '$.components.nh3')::VARCHAR AS DOUBLE) AS nh3
FROM replies
