-- Each model's features by mean absolute Shapley value.
-- uses: tree_shap, background_shap, model_inputs
WITH explained AS (
    SELECT * FROM (SELECT * FROM tree_shap UNION ALL SELECT * FROM background_shap)
    UNPIVOT (shap FOR feature IN (COLUMNS(* EXCLUDE (site_id, ts, horizon_hours, base_value))))
)
SELECT horizon_hours, feature, display_name, avg(abs(shap)) AS mean_abs_shap,
       (row_number() OVER (PARTITION BY horizon_hours ORDER BY mean_abs_shap DESC, place))::INT
           AS importance_rank
FROM explained JOIN model_inputs USING (horizon_hours, feature)
GROUP BY horizon_hours, feature, display_name, place
QUALIFY importance_rank <= 20
