-- Incidents of kept types by the road whose node is nearest, within 900 m; every incident meets every node.
WITH incidents AS (
    SELECT latitude, longitude, count(*) AS n,
           sum(CASE WHEN issue_reported IN ('TRAFFIC FATALITY', 'FLEET ACC/ FATAL', 'AUTO/ PED', 'Crash Urgent') THEN 3
                    WHEN issue_reported IN ('COLLISION WITH INJURY', 'COLLISN/ LVNG SCN', 'FLEET ACC/ INJURY') THEN 2
                    ELSE 1 END) AS severity
    FROM incident_reports
    WHERE issue_reported NOT IN ('BLOCKED DRIV/ HWY', 'BOAT ACCIDENT', 'LOOSE LIVESTOCK', 'N / HZRD TRFC VIOL')
      AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY latitude, longitude
),
node_list AS (
    SELECT way_id, unnest(nodes) AS node FROM road_ways
),
distances AS (
    SELECT latitude, longitude, n, severity, way_id,
           2 * 6371000 * asin(least(1, sqrt(sin(radians(node.lat - latitude) / 2) ** 2
             + cos(radians(latitude)) * cos(radians(node.lat)) * sin(radians(node.lon - longitude) / 2) ** 2))) AS distance
    FROM incidents, node_list
    WHERE node.lat IS NOT NULL AND node.lon IS NOT NULL
),
nearest AS (
    SELECT latitude, longitude, any_value(n) AS n, any_value(severity) AS severity, min((distance, way_id)) AS best
    FROM distances
    WHERE distance <= 900
    GROUP BY latitude, longitude
)
SELECT r.way_id, r.name, r.highway, CAST(sum(n) AS BIGINT) AS n_incidents, CAST(sum(severity) AS BIGINT) AS severity_sum
FROM nearest
JOIN road_ways r ON r.way_id = best[2]
GROUP BY r.way_id, r.name, r.highway
