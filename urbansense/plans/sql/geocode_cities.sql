-- One position per city text of the readings; (0, 0) on a miss.
WITH best AS (
    SELECT name, latitude, longitude
    FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY rank, place_id) AS rn
          FROM places WHERE name IS NOT NULL)
    WHERE rn = 1
),
geo AS (
    SELECT c.city, coalesce(b.latitude, 0.0) AS latitude, coalesce(b.longitude, 0.0) AS longitude,
           b.name IS NOT NULL AS geocoded
    FROM (SELECT DISTINCT city FROM air_quality WHERE city IS NOT NULL) c
    LEFT JOIN best b ON c.city = b.name
)
SELECT * FROM geo
