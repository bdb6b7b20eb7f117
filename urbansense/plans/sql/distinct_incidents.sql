-- Reports within 300 m and 30 minutes of each other, directly or through others, as one incident.
WITH RECURSIVE reports AS (
    SELECT traffic_report_id AS id, published_date AS time, latitude AS lat, longitude AS lon,
           CASE WHEN issue_reported IN ('TRAFFIC FATALITY', 'FLEET ACC/ FATAL', 'AUTO/ PED', 'Crash Urgent') THEN 3
                WHEN issue_reported IN ('COLLISION WITH INJURY', 'COLLISN/ LVNG SCN', 'FLEET ACC/ INJURY') THEN 2
                ELSE 1 END AS severity
    FROM (SELECT * FROM incident_reports
          QUALIFY row_number() OVER (PARTITION BY traffic_report_id ORDER BY traffic_report_status_date_time DESC) = 1)
    WHERE issue_reported NOT IN ('BLOCKED DRIV/ HWY', 'BOAT ACCIDENT', 'LOOSE LIVESTOCK', 'N / HZRD TRFC VIOL')
),
links AS (
    SELECT a.id AS a, b.id AS b
    FROM reports a
    JOIN reports b ON b.time BETWEEN a.time - INTERVAL 30 MINUTE AND a.time + INTERVAL 30 MINUTE
    WHERE 2 * 6371000 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 300
),
reached AS (
    SELECT id AS a, id AS b FROM reports
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
),
first AS (
    SELECT a AS id, min(b) AS incident_id FROM reached GROUP BY a
)
SELECT incident_id, min(time) AS first_published, max(time) AS last_published, count(*) AS n_reports,
       CAST(max(severity) AS INTEGER) AS severity_level
FROM reports
JOIN first USING (id)
GROUP BY incident_id
