-- The history with one row per hour and measure, nulls included.
-- uses: history
SELECT * FROM history
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (site_id, ts))))
