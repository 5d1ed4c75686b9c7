-- The live rows, each once, with NaN and the infinities as null.
SELECT arrival_id, site_id, ts,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (arrival_id, site_id, ts)))
            THEN COLUMNS(* EXCLUDE (arrival_id, site_id, ts)) END
FROM (SELECT DISTINCT * EXCLUDE (arrived_at) FROM live_rows)
