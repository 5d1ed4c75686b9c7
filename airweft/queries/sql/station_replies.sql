-- Each station feed once, with its body as JSON if it is valid.
SELECT feed_id, site_id, fetched_at,
       (CASE WHEN json_valid(body) THEN body END)::JSON AS reply,
       coalesce((reply ->> '$.status') = 'ok', false) AS is_ok
FROM (SELECT DISTINCT * FROM station_feeds)
