-- Monthly mean and day count of every species per city.
SELECT specie AS env, city, strftime(reading_date, '%Y-%m') AS month,
       avg(median) AS avgMedian, count(median) AS n_days
FROM air_quality
WHERE specie IS NOT NULL AND reading_date IS NOT NULL
GROUP BY 1, 2, 3
