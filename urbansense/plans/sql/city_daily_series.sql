-- Daily PM2.5 and temperature rows, as recorded, of the city with the most readings.
WITH busiest AS (
    SELECT city
    FROM air_quality
    WHERE specie IN ('pm25', 'temperature') AND city IS NOT NULL
    GROUP BY city
    ORDER BY count(*) DESC, city
    LIMIT 1
)
SELECT reading_date, city, specie AS env, median
FROM air_quality
WHERE specie IN ('pm25', 'temperature') AND city = (SELECT city FROM busiest)
