-- One row per weather reply and UTC hour.
WITH replies AS MATERIALIZED (SELECT DISTINCT * FROM weather_payloads WHERE json_valid(body)),
arrays AS (
    SELECT payload_id, site_id, request_kind, fetched_at,
           coalesce((body ->> '$.utc_offset_seconds')::INT, 0) AS utc_offset,
           body ->> '$.hourly.time[*]' AS times,
           body -> '$.hourly.temperature_2m[*]' AS temperature,
           body -> '$.hourly.relative_humidity_2m[*]' AS humidity,
           body -> '$.hourly.wind_speed_10m[*]' AS wind_speed,
           body -> '$.hourly.surface_pressure[*]' AS pressure,
           body -> '$.hourly.precipitation[*]' AS rainfall
    FROM replies
),
entries AS (
    SELECT payload_id, site_id, request_kind, fetched_at, utc_offset,
           unnest(times) AS local_time, generate_subscripts(times, 1) AS entry,
           unnest(temperature) AS temperature,
           unnest(humidity) AS humidity,
           unnest(wind_speed) AS wind_speed,
           unnest(pressure) AS pressure,
           unnest(rainfall) AS rainfall
    FROM arrays
)
SELECT payload_id, site_id, request_kind, fetched_at,
       try_strptime(local_time, '%Y-%m-%dT%H:%M') - to_seconds(utc_offset) AS ts,
       TRY_CAST(temperature::VARCHAR AS DOUBLE) AS temperature,
       TRY_CAST(humidity::VARCHAR AS DOUBLE) AS humidity,
       TRY_CAST(wind_speed::VARCHAR AS DOUBLE) AS wind_speed,
       TRY_CAST(pressure::VARCHAR AS DOUBLE) AS pressure,
       TRY_CAST(rainfall::VARCHAR AS DOUBLE) AS rainfall
FROM entries
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payload_id, ts ORDER BY entry DESC) = 1
