-- City-wide Traffic Score per day.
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
xn_day AS (
    SELECT atd_device_id, CAST(read_date AS DATE) AS day, intersection_name,
           sum(CASE WHEN weighted_avg_speed IS NOT NULL AND total_volume IS NOT NULL
                    THEN weighted_avg_speed * total_volume END)
             / nullif(sum(CASE WHEN speed_limit IS NOT NULL AND total_volume IS NOT NULL
                               THEN CAST(speed_limit AS DOUBLE) * total_volume END), 0) AS traffic_score,
           CAST(sum(total_volume) AS BIGINT) AS vol_per_xn_day
    FROM limited
    WHERE intersection_name IS NOT NULL
    GROUP BY atd_device_id, CAST(read_date AS DATE), intersection_name
),
daily AS (
    SELECT day,
           sum(CASE WHEN traffic_score IS NOT NULL AND vol_per_xn_day IS NOT NULL
                    THEN traffic_score * vol_per_xn_day END)
             / nullif(CAST(sum(vol_per_xn_day) AS DOUBLE), 0) AS weighted_TS
    FROM xn_day
    GROUP BY day
)
SELECT * FROM daily
