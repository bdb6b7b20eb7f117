-- Runs of whole days on which a device delivered nothing: every silent day, grouped into islands.
WITH days AS (SELECT DISTINCT atd_device_id, CAST(read_date AS DATE) AS day FROM traffic_counts),
spans AS (SELECT atd_device_id, min(day) AS a, max(day) AS b FROM days GROUP BY atd_device_id),
calendar AS (
    SELECT atd_device_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
),
silent AS (
    SELECT atd_device_id, day, day - CAST(row_number() OVER (PARTITION BY atd_device_id ORDER BY day) AS INTEGER) AS island
    FROM calendar ANTI JOIN days USING (atd_device_id, day)
)
SELECT s.atd_device_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, d.detector_status
FROM silent s LEFT JOIN detectors d ON d.detector_id = s.atd_device_id
GROUP BY s.atd_device_id, island, d.detector_status
