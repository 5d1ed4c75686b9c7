-- One row per air reply and UTC hour.
WITH replies AS MATERIALIZED (SELECT DISTINCT * FROM air_payloads WHERE json_valid(body)),
arrays AS (
    SELECT payload_id, site_id, request_kind, fetched_at,
           coalesce((body ->> '$.utc_offset_seconds')::INT, 0) AS utc_offset,
           body ->> '$.hourly.time[*]' AS times,
           body -> '$.hourly.pm2_5[*]' AS modeled_pm25,
           body -> '$.hourly.pm10[*]' AS modeled_pm10,
           body -> '$.hourly.ozone[*]' AS ozone,
           body -> '$.hourly.nitrogen_dioxide[*]' AS no2,
           body -> '$.hourly.nitrogen_monoxide[*]' AS nitric_oxide,
           body -> '$.hourly.sulphur_dioxide[*]' AS so2,
           body -> '$.hourly.carbon_monoxide[*]' AS co,
           body -> '$.hourly.us_aqi[*]' AS aqi
    FROM replies
),
entries AS (
    SELECT payload_id, site_id, request_kind, fetched_at, utc_offset,
           unnest(times) AS local_time, generate_subscripts(times, 1) AS entry,
           unnest(modeled_pm25) AS modeled_pm25,
           unnest(modeled_pm10) AS modeled_pm10,
           unnest(ozone) AS ozone,
           unnest(no2) AS no2,
           unnest(nitric_oxide) AS nitric_oxide,
           unnest(so2) AS so2,
           unnest(co) AS co,
           unnest(aqi) AS aqi
    FROM arrays
)
SELECT payload_id, site_id, request_kind, fetched_at,
       try_strptime(local_time, '%Y-%m-%dT%H:%M') - to_seconds(utc_offset) AS ts,
       TRY_CAST(modeled_pm25::VARCHAR AS DOUBLE) AS modeled_pm25,
       TRY_CAST(modeled_pm10::VARCHAR AS DOUBLE) AS modeled_pm10,
       TRY_CAST(ozone::VARCHAR AS DOUBLE) AS ozone,
       TRY_CAST(no2::VARCHAR AS DOUBLE) AS no2,
       TRY_CAST(nitric_oxide::VARCHAR AS DOUBLE) AS nitric_oxide,
       TRY_CAST(so2::VARCHAR AS DOUBLE) AS so2,
       TRY_CAST(co::VARCHAR AS DOUBLE) AS co,
       TRY_CAST(aqi::VARCHAR AS DOUBLE) AS aqi
FROM entries
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payload_id, ts ORDER BY entry DESC) = 1
