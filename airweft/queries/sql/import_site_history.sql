-- The history in which the highest file that has an hour replaces the stored row.
-- uses: history
-- applies: read_history_files to files_as_sites as history_files
SELECT *
FROM (
    SELECT * FROM history
    UNION ALL BY NAME
    SELECT files.site_id, applied.* EXCLUDE (site_id, file_name), file_id
    FROM applied JOIN main.history_files AS files ON file_id = applied.site_id
)
QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY file_id DESC NULLS LAST) = 1
