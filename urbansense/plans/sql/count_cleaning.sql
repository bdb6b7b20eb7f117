-- Through-traffic rows merged per device, bin, intersection text and direction.
WITH clean AS (
    SELECT atd_device_id, read_date, intersection_name, direction,
           CAST(sum(volume) AS BIGINT) AS sum_volume,
           sum(CASE WHEN volume IS NOT NULL AND speed_average IS NOT NULL
                    THEN volume * speed_average END) AS sum_speed
    FROM traffic_counts
    WHERE movement = 'THRU'
    GROUP BY atd_device_id, read_date, intersection_name, direction
)
SELECT *, sum_speed / nullif(CAST(sum_volume AS DOUBLE), 0) AS overall_average_speed FROM clean
