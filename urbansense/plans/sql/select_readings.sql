-- Daily PM2.5 and temperature readings outside November and December 2019.
SELECT reading_date, city, specie AS env, median
FROM air_quality
WHERE specie IN ('pm25', 'temperature') AND reading_date IS NOT NULL
  AND NOT (reading_date BETWEEN DATE '2019-11-01' AND DATE '2019-12-31')
