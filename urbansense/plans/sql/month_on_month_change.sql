-- Change of each monthly mean against the calendar month before.
WITH mm AS (
    SELECT specie AS env, city, strftime(reading_date, '%Y-%m') AS month, avg(median) AS avgMedian
    FROM air_quality
    WHERE specie IN ('pm25', 'temperature') AND reading_date IS NOT NULL
      AND NOT (reading_date BETWEEN DATE '2019-11-01' AND DATE '2019-12-31')
    GROUP BY 1, 2, 3
),
idx AS (
    SELECT env, city, month, avgMedian,
           CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS k
    FROM mm
    WHERE avgMedian IS NOT NULL
),
chg AS (
    SELECT a.env, a.city, a.month, a.avgMedian - b.avgMedian AS diff
    FROM idx a
    JOIN idx b ON a.env = b.env AND a.city = b.city AND b.k = a.k - 1
)
SELECT * FROM chg
