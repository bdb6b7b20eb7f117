-- Road Danger Score per month, from raw counts, limits and incident reports.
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
),
inc AS (
    SELECT traffic_report_id, published_date, issue_reported,
           strftime(published_date, '%Y-%m') AS year_month
    FROM incident_reports
    WHERE issue_reported IS NOT NULL
      AND issue_reported NOT IN ('BLOCKED DRIV/ HWY', 'BOAT ACCIDENT', 'LOOSE LIVESTOCK', 'N / HZRD TRFC VIOL')
),
sev AS (
    SELECT traffic_report_id, published_date, issue_reported, year_month,
           CASE WHEN issue_reported IN ('TRAFFIC FATALITY', 'FLEET ACC/ FATAL', 'AUTO/ PED', 'Crash Urgent') THEN 3
                WHEN issue_reported IN ('COLLISION WITH INJURY', 'COLLISN/ LVNG SCN', 'FLEET ACC/ INJURY') THEN 2
                ELSE 1 END AS severity_level
    FROM inc
),
msev AS (
    SELECT year_month, CAST(sum(severity_level) AS BIGINT) AS severity_sum
    FROM sev
    GROUP BY year_month
),
danger AS (
    SELECT s.year_month, s.severity_sum, v.total_volume_for_month,
           s.severity_sum / nullif(CAST(v.total_volume_for_month AS DOUBLE), 0) * 10000 AS safety_score
    FROM msev s
    JOIN mvol v ON s.year_month = v.month
)
SELECT * FROM danger
