-- Running CUSUM of every city's monthly study series.
WITH mm AS (
    SELECT specie AS env, city, strftime(reading_date, '%Y-%m') AS month, avg(median) AS avgMedian
    FROM air_quality
    WHERE specie IN ('pm25', 'temperature') AND reading_date IS NOT NULL
      AND NOT (reading_date BETWEEN DATE '2019-11-01' AND DATE '2019-12-31')
    GROUP BY 1, 2, 3
),
series AS (
    SELECT env, city, month, avgMedian
    FROM mm
    WHERE avgMedian IS NOT NULL AND month IN ('2019-01','2019-02','2019-03','2019-04','2019-05','2019-06','2019-07','2019-08','2019-09','2019-10','2020-01','2020-02','2020-03','2020-04','2020-05','2020-06','2020-07','2020-08','2020-09','2020-10')
),
path AS (
    SELECT env, city, month, avgMedian,
           sum(avgMedian - series_mean) OVER (PARTITION BY env, city ORDER BY month
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS S
    FROM (SELECT *, avg(avgMedian) OVER (PARTITION BY env, city) AS series_mean FROM series)
)
SELECT * FROM path
