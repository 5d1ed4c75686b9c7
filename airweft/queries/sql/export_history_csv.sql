-- The exported lines: the history with each site's name.
-- uses: history
SELECT site_id, nullif(site_name, '') AS site_name, history.* EXCLUDE (site_id)
FROM history LEFT JOIN sites USING (site_id)
