-- Volume and speed of 2019 and 2020 over the months, weekdays and hours that a device counted in both.
WITH bins AS (
    SELECT atd_device_id, read_date, sum(volume) AS volume, sum(volume * speed_average) AS speeds
    FROM traffic_counts
    WHERE movement = 'THRU'
    GROUP BY atd_device_id, read_date
    HAVING sum(volume) IS NOT NULL
),
slots AS (
    SELECT atd_device_id, year(read_date) AS year, month(read_date) AS month, dayofweek(read_date) AS weekday,
           hour(read_date) AS hour, avg(volume) AS volume, sum(speeds) / nullif(sum(volume), 0) AS speed
    FROM bins
    WHERE month(read_date) <= 10
    GROUP BY ALL
)
SELECT atd_device_id, CAST(month AS INTEGER) AS month, count(*) AS n_slots,
       avg(a.volume) AS volume_2019, avg(b.volume) AS volume_2020,
       avg(CASE WHEN b.speed IS NOT NULL THEN a.speed END) AS speed_2019,
       avg(CASE WHEN a.speed IS NOT NULL THEN b.speed END) AS speed_2020
FROM (SELECT * FROM slots WHERE year = 2019) a
JOIN (SELECT * FROM slots WHERE year = 2020) b USING (atd_device_id, month, weekday, hour)
GROUP BY atd_device_id, month
