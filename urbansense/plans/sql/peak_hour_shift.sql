-- Busiest hour of each device and its share of the volume, January to October of 2019 and 2020.
WITH hours AS (
    SELECT atd_device_id, year(read_date) AS y, hour(read_date) AS h, coalesce(sum(volume), 0) AS v
    FROM traffic_counts
    WHERE movement = 'THRU' AND year(read_date) IN (2019, 2020) AND month(read_date) <= 10
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(v) OVER (PARTITION BY atd_device_id, y) AS total,
           row_number() OVER (PARTITION BY atd_device_id, y ORDER BY v DESC, h) AS place
    FROM hours
)
SELECT atd_device_id, CAST(a.h AS INTEGER) AS peak_2019, a.v / a.total AS share_2019,
       CAST(b.h AS INTEGER) AS peak_2020, b.v / b.total AS share_2020
FROM ranked a JOIN ranked b USING (atd_device_id)
WHERE a.y = 2019 AND b.y = 2020 AND a.place = 1 AND b.place = 1 AND a.total > 0 AND b.total > 0
