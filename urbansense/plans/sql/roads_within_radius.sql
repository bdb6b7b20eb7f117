-- Every detector and road within 900 m, by brute force over all pairs.
WITH pts AS (
    SELECT detector_id AS atd_device_id, latitude AS lat0, longitude AS lon0
    FROM detectors
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
seg AS (
    SELECT way_id, nodes[i].lat AS alat, nodes[i].lon AS alon,
           nodes[least(i + 1, len(nodes))].lat AS blat, nodes[least(i + 1, len(nodes))].lon AS blon
    FROM (
        SELECT way_id, nodes, unnest(range(1, greatest(len(nodes) - 1, 1) + 1)) AS i
        FROM road_ways
        WHERE len(nodes) > 0 AND TRUE
    )
),
proj AS (
    SELECT atd_device_id, lat0, lon0, way_id,
           ((((alon - lon0 + 180.0) % 360.0) + 360.0) % 360.0 - 180.0) * 6371000.0 * pi() / 180.0 * cos(radians((alat + lat0) / 2)) AS ax,
           (alat - lat0) * 6371000.0 * pi() / 180.0 AS ay,
           ((((blon - lon0 + 180.0) % 360.0) + 360.0) % 360.0 - 180.0) * 6371000.0 * pi() / 180.0 * cos(radians((blat + lat0) / 2)) AS bx,
           (blat - lat0) * 6371000.0 * pi() / 180.0 AS by_
    FROM pts, seg
    WHERE alat IS NOT NULL AND alon IS NOT NULL AND blat IS NOT NULL AND blon IS NOT NULL
),
closest AS (
    SELECT atd_device_id, lat0, lon0, way_id, ax, ay, bx - ax AS dx, by_ - ay AS dy,
           CASE WHEN (bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay) > 0
                THEN least(greatest(-(ax * (bx - ax) + ay * (by_ - ay))
                                    / ((bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay)), 0.0), 1.0)
                ELSE 0.0 END AS t
    FROM proj
),
dist AS (
    SELECT atd_device_id, lat0, lon0, way_id,
           min(sqrt((ax + t * dx) * (ax + t * dx) + (ay + t * dy) * (ay + t * dy))) AS distance_m
    FROM closest
    WHERE sqrt((ax + t * dx) * (ax + t * dx) + (ay + t * dy) * (ay + t * dy)) <= 900.0
    GROUP BY atd_device_id, lat0, lon0, way_id
)
SELECT atd_device_id, way_id, distance_m FROM dist
