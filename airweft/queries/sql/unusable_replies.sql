-- The replies from which the decoders' statements take no row, each with the first reason.
-- uses: decode_weather_hours, decode_air_hours, decode_measurements
WITH replies AS (
    SELECT 'weather_payloads' AS source, payload_id AS id, body, 'hourly.time' AS path
    FROM weather_payloads ANTI JOIN decode_weather_hours USING (payload_id)
    UNION SELECT 'air_payloads', payload_id, body, 'hourly.time'
    FROM air_payloads ANTI JOIN decode_air_hours USING (payload_id)
    UNION SELECT 'measurement_pages', page_id, body, 'results'
    FROM measurement_pages ANTI JOIN decode_measurements USING (page_id)
    UNION SELECT 'location_pages', page_id, body, 'results' FROM location_pages
)
SELECT source, id,
       CASE WHEN coalesce(trim(body), '') = '' THEN 'empty body'
            WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'not a JSON object'
            WHEN json_type(reply, '$.' || path) IS DISTINCT FROM 'ARRAY'
                THEN 'no ' || path || ' array'
            WHEN json_array_length(reply, '$.' || path) = 0 THEN 'empty array'
            WHEN source = 'location_pages' THEN if(
                list_count([TRY_CAST(n::VARCHAR AS BIGINT)
                            FOR n IN json_extract(reply, '$.results[*].id')]) = 0,
                'no location id', NULL)
            WHEN list_count([TRY_CAST(moment AS TIMESTAMP) FOR moment IN json_extract_string(
                                 reply, '$.results[*].period.datetimeFrom.utc')]) = 0
                THEN 'no valid time'
            WHEN list_count([TRY_CAST(n::VARCHAR AS DOUBLE)
                             FOR n IN json_extract(reply, '$.results[*].value')]) = 0
                THEN 'no value'
            ELSE 'no entry in range' END AS problem
FROM (SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS reply FROM replies)
WHERE problem IS NOT NULL
