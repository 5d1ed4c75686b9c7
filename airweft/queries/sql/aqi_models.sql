-- The registered AQI models.
SELECT * REPLACE (horizon_hours::INT AS horizon_hours), len(nodes) > 0 AS has_trees
FROM deployed_models
WHERE horizon_hours IN (24, 48, 72)
