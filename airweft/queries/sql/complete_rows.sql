-- The hours that have every measure.
-- uses: history
SELECT * FROM history WHERE COLUMNS(*) IS NOT NULL
