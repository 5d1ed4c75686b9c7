-- The refreshed history with each site's newest live row on its end.
-- applies: patch_latest to refreshed_history as history
SELECT * FROM applied
