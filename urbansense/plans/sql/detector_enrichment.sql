-- Clean count rows with their detector's status and position.
WITH clean AS (
    SELECT atd_device_id, read_date, intersection_name, direction,
           CAST(sum(volume) AS BIGINT) AS sum_volume,
           sum(CASE WHEN volume IS NOT NULL AND speed_average IS NOT NULL
                    THEN volume * speed_average END) AS sum_speed
    FROM traffic_counts
    WHERE movement = 'THRU'
    GROUP BY atd_device_id, read_date, intersection_name, direction
)
SELECT c.atd_device_id, c.read_date, c.intersection_name, c.direction, c.sum_volume,
       c.sum_speed / nullif(CAST(c.sum_volume AS DOUBLE), 0) AS overall_average_speed,
       d.detector_status, d.latitude, d.longitude
FROM clean c
JOIN detectors d ON c.atd_device_id = d.detector_id
