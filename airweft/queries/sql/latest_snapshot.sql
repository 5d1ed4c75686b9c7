-- Each site's current state.
-- uses: latest_hour, category_scale
SELECT site_id, ts, aqi, category, severity,
       round_even(current_pm25 * 10, 0) / 10 AS pm25,
       round_even(greatest(modeled_pm10, current_pm25) * 10, 0) / 10 AS pm10,
       round_even(ozone * 10, 0) / 10 AS ozone,
       round_even(no2 * 10, 0) / 10 AS no2,
       round_even(so2 * 10, 0) / 10 AS so2,
       round_even(co * 10, 0) / 10 AS co,
       round_even(temperature * 10, 0) / 10 AS temperature,
       round_even(humidity * 10, 0) / 10 AS humidity,
       round_even(pressure * 10, 0) / 10 AS pressure
FROM latest_hour JOIN category_scale ON aqi > above AND aqi <= up_to
