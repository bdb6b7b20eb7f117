-- Directions of each device bin merged into one volume and weighted speed.
WITH clean AS (
    SELECT atd_device_id, read_date, intersection_name, direction,
           CAST(sum(volume) AS BIGINT) AS sum_volume,
           sum(CASE WHEN volume IS NOT NULL AND speed_average IS NOT NULL
                    THEN volume * speed_average END) AS sum_speed
    FROM traffic_counts
    WHERE movement = 'THRU'
    GROUP BY atd_device_id, read_date, intersection_name, direction
),
intervals AS (
    SELECT atd_device_id, read_date, intersection_name,
           CAST(sum(sum_volume) AS BIGINT) AS total_volume,
           sum(sum_speed) AS total_speeds,
           sum(sum_speed) / nullif(CAST(sum(sum_volume) AS DOUBLE), 0) AS weighted_avg_speed
    FROM clean
    GROUP BY atd_device_id, read_date, intersection_name
)
SELECT * FROM intervals
