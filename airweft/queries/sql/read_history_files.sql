-- The typed rows of each site's preferred CSV file; of several lines for an hour the last wins.
WITH chosen AS (
    SELECT site_id, file_name, replace(csv_text, chr(13) || chr(10), chr(10)) AS csv_text,
           list_position(['current.csv', 'backfilled.csv', 'legacy.csv'], file_name) AS preference
    FROM history_files
    WHERE preference > 0
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY preference, file_id DESC) = 1
),
lines AS (
    SELECT site_id, file_name, unnest(found) AS line, generate_subscripts(found, 1) AS line_number
    FROM (SELECT *, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\n])+') AS found FROM chosen)
),
cells AS MATERIALIZED (
    SELECT site_id, file_name, line_number,
           trim(unnest(found), ' "') AS cell, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1) AS found FROM lines)
),
named AS (
    SELECT site_id, cells.file_name, cells.line_number, header.cell AS name, cells.cell,
           CASE WHEN regexp_full_match(cells.cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(TRY_CAST(cells.cell AS DOUBLE))
                THEN TRY_CAST(cells.cell AS DOUBLE) END AS number
    FROM cells JOIN cells AS header USING (site_id, place)
    WHERE header.line_number = 1 AND cells.line_number > 1
),
typed AS (
    SELECT site_id, line_number,
           regexp_extract(max(cell) FILTER (name = 'timestamp'),
                          '^(\d{4}-\d\d-\d\d)[ T](\d\d:\d\d(?::\d\d)?)(?:Z|([+-])(\d\d:\d\d))?$',
                          ['day', 'clock', 'sign', 'shift']) AS moment,
           file_name,
           max(number) FILTER (name = 'temperature') AS temperature,
           max(number) FILTER (name = 'humidity') AS humidity,
           max(number) FILTER (name = 'wind_speed') AS wind_speed,
           max(number) FILTER (name = 'pressure') AS pressure,
           max(number) FILTER (name = 'rainfall') AS rainfall,
           max(number) FILTER (name = 'modeled_pm25') AS modeled_pm25,
           max(number) FILTER (name = 'modeled_pm10') AS modeled_pm10,
           max(number) FILTER (name = 'ozone') AS ozone,
           max(number) FILTER (name = 'no2') AS no2,
           max(number) FILTER (name = 'nitric_oxide') AS nitric_oxide,
           max(number) FILTER (name = 'so2') AS so2,
           max(number) FILTER (name = 'co') AS co,
           max(number) FILTER (name = 'aqi') AS aqi,
           max(number) FILTER (name = 'ground_pm25') AS ground_pm25
    FROM named
    GROUP BY site_id, file_name, line_number
)
SELECT site_id,
       try_strptime(moment.day || ' ' || moment.clock, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
           - coalesce(TRY_CAST(nullif(moment.shift, '') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
             * if(moment.sign = '-', -1, 1) AS ts,
       * EXCLUDE (site_id, line_number, moment)
FROM typed
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY line_number DESC) = 1
