-- Monthly PM2.5 and temperature means per city outside November and December 2019.
WITH mm AS (
    SELECT specie AS env, city, strftime(reading_date, '%Y-%m') AS month, avg(median) AS avgMedian
    FROM air_quality
    WHERE specie IN ('pm25', 'temperature') AND reading_date IS NOT NULL
      AND NOT (reading_date BETWEEN DATE '2019-11-01' AND DATE '2019-12-31')
    GROUP BY 1, 2, 3
)
SELECT * FROM mm
