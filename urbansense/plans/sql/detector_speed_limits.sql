-- Speed limit of every detector from the nearest suitable road, 60 when none.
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
        WHERE len(nodes) > 0 AND maxspeed IS NOT NULL AND maxspeed <> ''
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
),
ring AS (
    SELECT atd_device_id, lat0, lon0, way_id, distance_m,
           CAST(CASE WHEN distance_m <= 300 THEN 300 WHEN distance_m <= 400 THEN 400
                     WHEN distance_m <= 500 THEN 500 WHEN distance_m <= 600 THEN 600
                     WHEN distance_m <= 700 THEN 700 WHEN distance_m <= 800 THEN 800
                     ELSE 900 END AS INTEGER) AS ring_m
    FROM dist
),
first_ring AS (
    SELECT atd_device_id, lat0, lon0, way_id, ring_m, distance_m
    FROM (SELECT *, min(ring_m) OVER (PARTITION BY atd_device_id) AS first_m FROM ring)
    WHERE ring_m = first_m
),
named AS (
    SELECT atd_device_id, lat0, lon0, way_id, ring_m, distance_m, name
    FROM (
        SELECT f.*, r.name,
               CASE WHEN r.name IS NOT NULL AND r.name <> '' THEN 1 ELSE 0 END AS is_named,
               max(CASE WHEN r.name IS NOT NULL AND r.name <> '' THEN 1 ELSE 0 END)
                   OVER (PARTITION BY f.atd_device_id) AS any_named
        FROM first_ring f
        JOIN road_ways r ON f.way_id = r.way_id
    )
    WHERE is_named = any_named
),
node_dist AS (
    SELECT n.atd_device_id, n.way_id, r.maxspeed,
           min(2 * 6371000.0 * atan2(sqrt(least(h, 1.0)), sqrt(1 - least(h, 1.0)))) AS node_distance_m
    FROM named n
    JOIN (
        SELECT way_id, maxspeed, unnest(nodes) AS node FROM road_ways
    ) r ON n.way_id = r.way_id,
    LATERAL (
        SELECT power(sin(radians(r.node.lat - n.lat0) / 2), 2)
             + cos(radians(n.lat0)) * cos(radians(r.node.lat)) * power(sin(radians(r.node.lon - n.lon0) / 2), 2) AS h
    )
    GROUP BY n.atd_device_id, n.way_id, r.maxspeed
),
nearest AS (
    SELECT atd_device_id, way_id, node_distance_m, maxspeed
    FROM (
        SELECT *, row_number() OVER (PARTITION BY atd_device_id ORDER BY node_distance_m, way_id) AS rn
        FROM node_dist
    )
    WHERE rn = 1
),
derived AS (
    SELECT d.detector_id AS atd_device_id,
           CAST(CASE WHEN n.way_id IS NULL THEN 60 ELSE CASE WHEN regexp_full_match(split_part(n.maxspeed, ' ', 1), '[0-9]+')
          THEN TRY_CAST(split_part(n.maxspeed, ' ', 1) AS INTEGER) END END AS INTEGER) AS speed_limit
    FROM detectors d
    LEFT JOIN nearest n ON d.detector_id = n.atd_device_id
)
SELECT * FROM derived
