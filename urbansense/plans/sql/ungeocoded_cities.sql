-- City texts that no place is named after.
SELECT city, count(*) AS n_rows
FROM air_quality
WHERE city IS NOT NULL AND city NOT IN (SELECT name FROM places WHERE name IS NOT NULL)
GROUP BY city
