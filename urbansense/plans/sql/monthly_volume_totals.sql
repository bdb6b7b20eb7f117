-- Through-traffic volume per month at devices with a posted limit.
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
),
limited AS (
    SELECT i.atd_device_id, i.read_date, i.intersection_name, i.total_volume,
           i.total_speeds, i.weighted_avg_speed, l.speed_limit
    FROM intervals i
    JOIN posted_limits l ON i.atd_device_id = l.atd_device_id
),
mvol AS (
    SELECT strftime(read_date, '%Y-%m') AS month,
           CAST(sum(total_volume) AS BIGINT) AS total_volume_for_month
    FROM limited
    GROUP BY 1
)
SELECT * FROM mvol
