-- Monthly PM2.5 and temperature of the city with the most readings.
WITH busiest AS (
    SELECT city
    FROM air_quality
    WHERE specie IN ('pm25', 'temperature') AND city IS NOT NULL
    GROUP BY city
    ORDER BY count(*) DESC, city
    LIMIT 1
),
mm AS (
    SELECT specie AS env, city, strftime(reading_date, '%Y-%m') AS month, avg(median) AS avgMedian
    FROM air_quality
    WHERE specie IN ('pm25', 'temperature') AND reading_date IS NOT NULL
      AND NOT (reading_date BETWEEN DATE '2019-11-01' AND DATE '2019-12-31')
    GROUP BY 1, 2, 3
)
SELECT env, city, month, avgMedian FROM mm WHERE city = (SELECT city FROM busiest)
