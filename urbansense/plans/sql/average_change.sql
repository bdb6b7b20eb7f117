-- Mean year-on-year monthly change per city and variable.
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
idx AS (
    SELECT env, city, month, avgMedian,
           CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS k
    FROM series
    WHERE avgMedian IS NOT NULL
),
chg AS (
    SELECT a.env, a.city, a.month, a.avgMedian - b.avgMedian AS diff
    FROM idx a
    JOIN idx b ON a.env = b.env AND a.city = b.city AND b.k = a.k - 12
)
SELECT env, city, avg(diff) AS diff, count(diff) AS n_months FROM chg GROUP BY env, city
