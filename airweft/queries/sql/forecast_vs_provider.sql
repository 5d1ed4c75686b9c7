-- The own forecast beside the provider's.
-- uses: forecast_latest, provider_outlook, category_scale
SELECT site_id, own.step, ts, predicted_aqi, own.category, aqi AS provider_aqi,
       coalesce(scale.category, 'Unknown') AS provider_category, predicted_aqi - aqi AS difference
FROM forecast_latest AS own
LEFT JOIN provider_outlook USING (site_id, ts)
LEFT JOIN category_scale AS scale ON aqi > above AND aqi <= up_to
