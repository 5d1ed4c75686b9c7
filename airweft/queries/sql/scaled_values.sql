-- Every feature of every hour, as each AQI model scales it.
-- uses: feature_values, model_inputs
SELECT *, (value - center) / spread AS scaled FROM feature_values JOIN model_inputs USING (feature)
