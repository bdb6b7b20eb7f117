-- Monthly Traffic Score with the registry limit in force on each bin's day (as-of join).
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
lim AS (
    SELECT DISTINCT atd_device_id, effective_date, speed_limit FROM posted_limits
),
first_lim AS (
    SELECT atd_device_id, effective_date, speed_limit
    FROM (SELECT *, row_number() OVER (PARTITION BY atd_device_id ORDER BY effective_date) AS rn FROM lim)
    WHERE rn = 1
),
matched AS (
    SELECT i.*, l.speed_limit AS asof_limit, l.atd_device_id AS asof_device
    FROM intervals i
    ASOF LEFT JOIN lim l ON i.atd_device_id = l.atd_device_id AND CAST(i.read_date AS DATE) >= l.effective_date
),
limited AS (
    SELECT m.atd_device_id, m.read_date, m.intersection_name, m.total_volume, m.total_speeds, m.weighted_avg_speed,
           CASE WHEN m.asof_device IS NOT NULL THEN m.asof_limit ELSE f.speed_limit END AS speed_limit
    FROM matched m
    JOIN first_lim f ON m.atd_device_id = f.atd_device_id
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
),
monthly AS (
    SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
           avg(weighted_TS) AS traffic_score
    FROM daily
    GROUP BY 1, 2
)
SELECT * FROM monthly
