-- The readings on the measurement pages, from 2024 through the day before the fetch.
WITH pages AS MATERIALIZED (SELECT DISTINCT * FROM measurement_pages WHERE json_valid(body)),
entries AS (
    SELECT page_id, sensor_id, fetched_at,
           unnest(results) AS entry, generate_subscripts(results, 1) AS entry_number
    FROM (SELECT *, body -> '$.results[*]' AS results FROM pages)
),
texts AS (SELECT *, entry ->> '$.period.datetimeFrom.utc' AS moment FROM entries)
SELECT page_id, entry_number::INT AS entry_number, sensor_id,
       CASE WHEN regexp_matches(moment, '(Z|[+-]\d\d:\d\d)$')
            THEN make_timestamp(epoch_us(TRY_CAST(moment AS TIMESTAMPTZ)))
            ELSE TRY_CAST(moment AS TIMESTAMP) END AS ts,
       TRY_CAST((entry -> '$.value')::VARCHAR AS DOUBLE) AS ground_pm25
FROM texts
WHERE ground_pm25 IS NOT NULL AND ts >= TIMESTAMP '2024-01-01' AND ts < fetched_at::DATE
