-- The stretches of the AQI scale with their category, alert severity and guidance.
SELECT above::DOUBLE AS above, up_to::DOUBLE AS up_to, category, severity, guidance
FROM (VALUES
    ('-inf', '50', 'Good', NULL,
     'Air quality is satisfactory. Air pollution poses little or no risk.'),
    ('50', '100', 'Moderate', NULL,
     'Air quality is acceptable. Sensitive individuals may experience minor symptoms.'),
    ('100', '150', 'Unhealthy for Sensitive Groups', 'warning',
     'Sensitive groups: Reduce prolonged or heavy exertion outdoors.'),
    ('150', '200', 'Unhealthy', 'warning',
     'Everyone: Reduce prolonged exertion outdoors. '
         || 'Sensitive groups should avoid outdoor activity.'),
    ('200', '300', 'Very Unhealthy', 'high',
     'Everyone: Avoid outdoor activities. Keep windows closed.'),
    ('300', '500', 'Hazardous', 'severe',
     'Health warning: Emergency conditions. Remain indoors and keep activity minimal.'),
    ('500', 'inf', 'Hazardous', 'critical',
     'Health warning: Emergency conditions. Remain indoors and keep activity minimal.')
) AS scale(above, up_to, category, severity, guidance)
