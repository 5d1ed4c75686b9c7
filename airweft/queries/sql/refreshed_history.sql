-- The history in which each hour's latest run has replaced the stored row.
-- uses: history, assemble_live_rows
SELECT * EXCLUDE (run_hour)
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM assemble_live_rows)
QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY run_hour DESC NULLS LAST) = 1
