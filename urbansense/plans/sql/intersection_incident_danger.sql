-- Severity of incidents within 300 m of each detector per 10,000 vehicles it counted (brute force over all pairs).
WITH det AS (
    SELECT detector_id AS atd_device_id, latitude AS lat0, longitude AS lon0
    FROM detectors
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
inc AS (
    SELECT latitude, longitude,
           CASE WHEN issue_reported IN ('TRAFFIC FATALITY', 'FLEET ACC/ FATAL', 'AUTO/ PED', 'Crash Urgent') THEN 3
                WHEN issue_reported IN ('COLLISION WITH INJURY', 'COLLISN/ LVNG SCN', 'FLEET ACC/ INJURY') THEN 2
                ELSE 1 END AS severity_level
    FROM incident_reports
    WHERE issue_reported IS NOT NULL
      AND issue_reported NOT IN ('BLOCKED DRIV/ HWY', 'BOAT ACCIDENT', 'LOOSE LIVESTOCK', 'N / HZRD TRFC VIOL')
      AND latitude IS NOT NULL AND longitude IS NOT NULL
),
near AS (
    SELECT d.atd_device_id, i.severity_level
    FROM det d, inc i,
    LATERAL (
        SELECT power(sin(radians(i.latitude - d.lat0) / 2), 2)
             + cos(radians(d.lat0)) * cos(radians(i.latitude)) * power(sin(radians(i.longitude - d.lon0) / 2), 2) AS h
    )
    WHERE 2 * 6371000.0 * atan2(sqrt(least(h, 1.0)), sqrt(1 - least(h, 1.0))) <= 300.0
),
sev AS (
    SELECT atd_device_id, CAST(sum(severity_level) AS BIGINT) AS severity_sum, count(*) AS n_incidents
    FROM near GROUP BY atd_device_id
),
vol AS (
    SELECT c.atd_device_id, CAST(sum(c.volume) AS BIGINT) AS total_volume
    FROM traffic_counts c
    WHERE c.movement = 'THRU' AND c.atd_device_id IN (SELECT atd_device_id FROM det)
    GROUP BY c.atd_device_id
)
SELECT v.atd_device_id, coalesce(s.severity_sum, 0) AS severity_sum, coalesce(s.n_incidents, 0) AS n_incidents,
       v.total_volume,
       coalesce(s.severity_sum, 0) / nullif(CAST(v.total_volume AS DOUBLE), 0) * 10000 AS danger_score
FROM vol v
LEFT JOIN sev s ON v.atd_device_id = s.atd_device_id
