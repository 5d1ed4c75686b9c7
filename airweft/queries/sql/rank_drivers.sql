-- The features of each site's latest hour, ranked by their rounded contribution.
-- uses: scaled_values
-- applies: tree_shap to latest_features as aqi_features
WITH explained AS (
    SELECT * FROM applied
    UNPIVOT (shap FOR feature IN (COLUMNS(* EXCLUDE (site_id, ts, horizon_hours, base_value))))
),
latest AS (SELECT * FROM scaled_values QUALIFY ts = max(ts) OVER (PARTITION BY site_id)),
ranked AS (
    SELECT site_id, horizon_hours, feature, display_name,
           round_even(if(has_trees, shap, coefficient * scaled) * 100, 0) / 100 AS contribution,
           (row_number() OVER (PARTITION BY site_id, horizon_hours
                               ORDER BY abs(contribution) DESC, place))::INT AS driver_rank
    FROM latest LEFT JOIN explained USING (site_id, ts, horizon_hours, feature)
)
SELECT *,
       driver_rank IS NOT DISTINCT FROM min(driver_rank) FILTER (contribution > 0) OVER forecast
           AS is_top_increase,
       driver_rank IS NOT DISTINCT FROM min(driver_rank) FILTER (contribution < 0) OVER forecast
           AS is_top_decrease
FROM ranked
WINDOW forecast AS (PARTITION BY site_id, horizon_hours)
