-- Each successful feed's clock in UTC. Around a clock change the earlier offset applies unless only
-- the later one gives the reading back.
-- uses: station_replies
WITH clocks AS MATERIALIZED (
    SELECT feed_id, site_id, fetched_at, reply ->> '$.data.time.s' AS local_time,
           regexp_full_match(local_time, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
               AS is_valid,
           TRY_CAST(left(local_time, 19) AS TIMESTAMP) AS clock,
           CASE WHEN time_zone IN (SELECT name FROM pg_timezone_names()) THEN time_zone END AS zone
    FROM station_replies LEFT JOIN sites USING (site_id)
    WHERE is_ok
),
readings AS (
    SELECT *,
           timezone('UTC', timezone(zone, clock - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_earlier,
           timezone('UTC', timezone(zone, clock + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS by_later
    FROM clocks
)
SELECT feed_id, site_id, local_time,
       CASE WHEN NOT is_valid THEN NULL
            WHEN length(local_time) > 19 THEN timezone('UTC', TRY_CAST(local_time AS TIMESTAMPTZ))
            WHEN timezone(zone, timezone('UTC', by_earlier)) <> clock
                 AND timezone(zone, timezone('UTC', by_later)) = clock THEN by_later
            ELSE by_earlier END AS ts,
       floor((epoch_us(fetched_at) - epoch_us(ts)) / 1e6)::BIGINT AS age_seconds
FROM readings
