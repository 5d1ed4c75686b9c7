-- Per hour and leaf, the flags of the features whose interval the hour lies in.
-- uses: scaled_values, leaf_boxes
SELECT site_id, ts, horizon_hours, tree, leaf,
       bit_or(if(scaled > above AND scaled <= up_to, flag, 0)) AS matches
FROM scaled_values JOIN leaf_boxes USING (horizon_hours, feature)
GROUP BY site_id, ts, horizon_hours, tree, leaf
