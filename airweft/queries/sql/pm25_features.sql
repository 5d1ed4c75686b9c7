-- The 13 features and the label of every hour that has them all.
-- uses: history
WITH derived AS (
    SELECT site_id, ts, ground_pm25, temperature, humidity, wind_speed, pressure,
           sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
           sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
           (isodow(ts) - 1)::INT AS day_of_week,
           lag(ground_pm25) OVER series AS pm25_lag_1,
           lag(ground_pm25, 24) OVER series AS pm25_lag_24,
           if(count(ground_pm25) OVER three = 3, avg(ground_pm25) OVER three, NULL)
               AS pm25_roll_mean_3,
           if(count(ground_pm25) OVER six = 6, avg(ground_pm25) OVER six, NULL) AS pm25_roll_mean_6
    FROM history
    WINDOW series AS (PARTITION BY site_id ORDER BY ts),
           three AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           six AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM derived WHERE COLUMNS(*) IS NOT NULL
