-- Per leaf and feature on its path: the interval that leads there, and its share of the cover.
-- A tree that is a single leaf gets one unbounded interval.
-- uses: aqi_models
WITH RECURSIVE tree_nodes AS (
    SELECT horizon_hours, unnest(nodes, recursive := true) FROM aqi_models
),
edges AS (
    SELECT parent.horizon_hours, parent.tree, parent.node AS parent_node, child.node,
           parent.feature,
           if(child.node = parent.right_node, parent.threshold, '-inf'::DOUBLE) AS above,
           if(child.node = parent.left_node, parent.threshold, 'inf'::DOUBLE) AS up_to,
           child.cover / parent.cover AS share
    FROM tree_nodes AS parent JOIN tree_nodes AS child USING (horizon_hours, tree)
    WHERE child.node IN (parent.left_node, parent.right_node)
),
paths AS (
    SELECT horizon_hours, tree, node AS leaf, leaf_value, node
    FROM tree_nodes
    WHERE leaf_value IS NOT NULL
    UNION ALL
    SELECT horizon_hours, tree, leaf, leaf_value, parent_node
    FROM paths JOIN edges USING (horizon_hours, tree, node)
)
SELECT horizon_hours, tree, leaf, leaf_value, coalesce(feature, 'hour') AS feature,
       coalesce(max(above), '-inf'::DOUBLE) AS above, coalesce(min(up_to), 'inf'::DOUBLE) AS up_to,
       coalesce(product(share), 1) AS share,
       1 << (row_number() OVER (PARTITION BY horizon_hours, tree, leaf) - 1) AS flag,
       count(*) OVER (PARTITION BY horizon_hours, tree, leaf) AS n_features
FROM paths LEFT JOIN edges USING (horizon_hours, tree, node)
WHERE node <> 0 OR leaf = 0
GROUP BY horizon_hours, tree, leaf, leaf_value, feature
