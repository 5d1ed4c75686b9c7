-- One row per station feed and pollutant, and one for each failed feed.
-- uses: station_replies
SELECT feed_id, site_id, is_ok,
       reply ->> '$.data.city.name' AS station_name,
       TRY_CAST((reply -> '$.data.city.geo[0]')::VARCHAR AS DOUBLE) AS latitude,
       TRY_CAST((reply -> '$.data.city.geo[1]')::VARCHAR AS DOUBLE) AS longitude,
       reply ->> '$.data.time.s' AS local_time,
       TRY_CAST((reply -> '$.data.aqi')::VARCHAR AS DOUBLE) AS aqi,
       coalesce(reply ->> '$.data.dominentpol', 'N/A') AS dominant,
       pollutant,
       TRY_CAST((reply -> 'data' -> 'iaqi' -> pollutant -> 'v')::VARCHAR AS DOUBLE) AS reading
FROM (
    SELECT *, unnest(coalesce(nullif(json_keys(reply, '$.data.iaqi'), []), [NULL])) AS pollutant
    FROM station_replies
    WHERE is_ok
)
UNION ALL BY NAME
SELECT feed_id, site_id, is_ok,
       if(json_type(reply, '$.data') = 'VARCHAR', reply ->> '$.data', 'unreadable') AS error_text
FROM station_replies
WHERE NOT is_ok
