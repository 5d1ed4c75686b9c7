-- The history with the model inputs filled forward, then backward, then with 0.
-- uses: history
WITH inputs AS (
    SELECT site_id, ts,
           temperature, humidity, pressure, modeled_pm25, modeled_pm10, ozone, no2,
           nitric_oxide, so2, co
    FROM history
),
filled AS (
    SELECT site_id, ts,
           coalesce(last_value(COLUMNS(* EXCLUDE (site_id, ts)) IGNORE NULLS) OVER forward,
                    last_value(COLUMNS(* EXCLUDE (site_id, ts)) IGNORE NULLS) OVER backward, 0)
    FROM inputs
    WINDOW forward AS (PARTITION BY site_id ORDER BY ts),
           backward AS (PARTITION BY site_id ORDER BY ts DESC)
)
SELECT history.* REPLACE (
       filled.temperature AS temperature,
       filled.humidity AS humidity,
       filled.pressure AS pressure,
       filled.modeled_pm25 AS modeled_pm25,
       filled.modeled_pm10 AS modeled_pm10,
       filled.ozone AS ozone,
       filled.no2 AS no2,
       filled.nitric_oxide AS nitric_oxide,
       filled.so2 AS so2,
       filled.co AS co,
       coalesce(ground_pm25, filled.modeled_pm25) AS ground_pm25)
FROM history JOIN filled USING (site_id, ts)
