-- Each location as its last entry on the newest page describes it.
WITH pages AS MATERIALIZED (SELECT DISTINCT * FROM location_pages WHERE json_valid(body)),
entries AS (
    SELECT page_id, unnest(results) AS entry, generate_subscripts(results, 1) AS entry_number
    FROM (SELECT page_id, body -> '$.results[*]' AS results FROM pages)
)
SELECT (entry ->> '$.id')::BIGINT AS location_id,
       coalesce(entry ->> '$.name', 'Unknown Location') AS location_name,
       TRY_CAST((entry -> '$.coordinates.latitude')::VARCHAR AS DOUBLE) AS latitude,
       TRY_CAST((entry -> '$.coordinates.longitude')::VARCHAR AS DOUBLE) AS longitude,
       entry -> '$.sensors[*]' AS sensors
FROM entries
WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY page_id DESC, entry_number DESC) = 1
