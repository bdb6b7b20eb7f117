-- Traffic Score per calendar month from the rows that had arrived 1, 7 and 30 days after the month's end, and from all.
WITH revisions AS (
    SELECT * FROM (VALUES (1), (7), (30), (NULL)) AS t(days)
),
clean AS (
    SELECT days, atd_device_id, read_date, intersection_name,
           CAST(sum(volume) AS BIGINT) AS total_volume,
           sum(CASE WHEN volume IS NOT NULL AND speed_average IS NOT NULL
                    THEN volume * speed_average END) AS total_speeds
    FROM traffic_counts, revisions
    WHERE movement = 'THRU'
      AND (days IS NULL
           OR ingested_at < date_trunc('month', read_date) + INTERVAL 1 MONTH + to_days(days))
    GROUP BY days, atd_device_id, read_date, intersection_name
),
xn_day AS (
    SELECT days, c.atd_device_id, CAST(read_date AS DATE) AS day, intersection_name,
           sum(total_speeds / nullif(CAST(total_volume AS DOUBLE), 0) * total_volume)
             / nullif(sum(CAST(speed_limit AS DOUBLE) * total_volume), 0) AS traffic_score,
           CAST(sum(total_volume) AS BIGINT) AS vol_per_xn_day
    FROM clean c
    JOIN posted_limits l ON c.atd_device_id = l.atd_device_id
    WHERE intersection_name IS NOT NULL
    GROUP BY days, c.atd_device_id, CAST(read_date AS DATE), intersection_name
),
daily AS (
    SELECT days, day, sum(traffic_score * vol_per_xn_day) / nullif(CAST(sum(vol_per_xn_day) AS DOUBLE), 0) AS score
    FROM xn_day
    GROUP BY days, day
),
monthly AS (
    SELECT days, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, avg(score) AS score
    FROM daily
    GROUP BY ALL
)
SELECT year, month,
       max(score) FILTER (days = 1) AS score_day_1,
       max(score) FILTER (days = 7) AS score_day_7,
       max(score) FILTER (days = 30) AS score_day_30,
       max(score) FILTER (days IS NULL) AS final_score
FROM monthly
GROUP BY year, month
