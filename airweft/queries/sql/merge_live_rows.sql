-- The history in which each hour's last live row has replaced the stored one.
-- uses: history, arrivals
SELECT *
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM arrivals)
QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY arrival_id DESC NULLS LAST) = 1
