-- Each pollutant's closed concentration bands, with the line that maps them onto the index.
SELECT pollutant, low::DOUBLE AS low, high::DOUBLE AS high, index_low,
       (index_high - index_low) / (high::DOUBLE - low::DOUBLE) AS slope
FROM (VALUES
    ('pm25', 0, 12, 0, 50),
    ('pm25', 12.1, 35.4, 51, 100),
    ('pm25', 35.5, 55.4, 101, 150),
    ('pm25', 55.5, 150.4, 151, 200),
    ('pm25', 150.5, 250.4, 201, 300),
    ('pm25', 250.5, 350.4, 301, 400),
    ('pm25', 350.5, 500.4, 401, 500),
    ('pm10', 0, 54, 0, 50),
    ('pm10', 55, 154, 51, 100),
    ('pm10', 155, 254, 101, 150),
    ('pm10', 255, 354, 151, 200),
    ('pm10', 355, 424, 201, 300),
    ('pm10', 425, 504, 301, 400),
    ('pm10', 505, 604, 401, 500)
) AS bands(pollutant, low, high, index_low, index_high)
