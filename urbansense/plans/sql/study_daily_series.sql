-- Daily PM2.5 and temperature readings inside the two study periods.
SELECT reading_date, city, specie AS env, median
FROM air_quality
WHERE specie IN ('pm25', 'temperature')
  AND (reading_date BETWEEN DATE '2019-01-01' AND DATE '2019-10-31'
       OR reading_date BETWEEN DATE '2020-01-01' AND DATE '2020-10-31')
