-- Each AQI model's prediction for every clean hour, by walking down every tree.
-- uses: scaled_values, aqi_models
WITH RECURSIVE tree_nodes AS (
    SELECT horizon_hours, unnest(nodes, recursive := true) FROM aqi_models
),
linear AS (
    SELECT site_id, ts, horizon_hours, intercept + coalesce(sum(coefficient * scaled), 0) AS part
    FROM scaled_values
    GROUP BY site_id, ts, horizon_hours, intercept
),
walks AS (
    SELECT site_id, ts, horizon_hours, tree, node
    FROM linear JOIN tree_nodes USING (horizon_hours)
    WHERE node = 0
    UNION ALL
    SELECT site_id, ts, horizon_hours, tree, if(scaled <= threshold, left_node, right_node)
    FROM walks
    JOIN tree_nodes USING (horizon_hours, tree, node)
    JOIN scaled_values USING (site_id, ts, horizon_hours, feature)
)
SELECT site_id, ts, horizon_hours, sum(part) AS prediction
FROM (
    SELECT * FROM linear
    UNION ALL
    SELECT site_id, ts, horizon_hours, leaf_value
    FROM walks JOIN tree_nodes USING (horizon_hours, tree, node)
)
GROUP BY site_id, ts, horizon_hours
