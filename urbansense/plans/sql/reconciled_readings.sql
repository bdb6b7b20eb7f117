-- One spelling for each city of a country, no repeated rows, and the position of the most prominent place of its name.
WITH keyed AS (
    SELECT *, lower(trim(regexp_replace(city, '\s+', ' ', 'g'))) AS key FROM air_quality
),
spelling AS (
    SELECT country, key, city FROM keyed
    GROUP BY country, key, city
    QUALIFY row_number() OVER (PARTITION BY country, key ORDER BY count(*) DESC, city) = 1
),
position AS (
    SELECT country, lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS key, latitude, longitude FROM places
    QUALIFY row_number() OVER (PARTITION BY country, key ORDER BY rank, place_id) = 1
),
distinct_rows AS (
    SELECT DISTINCT reading_date, country, key, specie, sample_count, min, max, median, variance FROM keyed
)
SELECT reading_date, country, city, specie, sample_count, min, max, median, variance, latitude, longitude
FROM distinct_rows
JOIN spelling USING (country, key)
LEFT JOIN position USING (country, key)
