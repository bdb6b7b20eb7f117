-- Speed near each incident in the hour after it, and in the same hour of up to eight weeks before and after.
WITH latest AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY traffic_report_id ORDER BY traffic_report_status_date_time DESC) = 1
),
near AS (
    SELECT traffic_report_id, detector_id AS atd_device_id, published_date,
           CASE WHEN issue_reported IN ('TRAFFIC FATALITY', 'FLEET ACC/ FATAL', 'AUTO/ PED', 'Crash Urgent') THEN 3
                WHEN issue_reported IN ('COLLISION WITH INJURY', 'COLLISN/ LVNG SCN', 'FLEET ACC/ INJURY') THEN 2
                ELSE 1 END AS severity_level
    FROM latest i, detectors d
    WHERE issue_reported NOT IN ('BLOCKED DRIV/ HWY', 'BOAT ACCIDENT', 'LOOSE LIVESTOCK', 'N / HZRD TRFC VIOL')
      AND 2 * 6371000 * asin(least(1, sqrt(sin(radians(d.latitude - i.latitude) / 2) ** 2
            + cos(radians(i.latitude)) * cos(radians(d.latitude)) * sin(radians(d.longitude - i.longitude) / 2) ** 2))) <= 900
),
windows AS (
    SELECT *, published_date + to_days(CAST(7 * week AS INTEGER)) AS first
    FROM near, range(-8, 9) AS weeks(week)
),
speeds AS (
    SELECT traffic_report_id, w.atd_device_id, severity_level,
           sum(volume * speed_average) FILTER (week = 0) / nullif(sum(volume) FILTER (week = 0), 0) AS speed_after,
           sum(volume * speed_average) FILTER (week <> 0) / nullif(sum(volume) FILTER (week <> 0), 0) AS usual_speed
    FROM windows w
    LEFT JOIN traffic_counts c
      ON c.atd_device_id = w.atd_device_id AND movement = 'THRU' AND read_date >= first AND read_date < first + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT *, speed_after / nullif(usual_speed, 0) AS speed_ratio FROM speeds
