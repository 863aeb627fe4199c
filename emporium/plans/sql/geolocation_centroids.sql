-- geolocation_centroids: DuckDB statement of the result over the landed tables.
WITH
g AS (
  SELECT
    geolocation_zip_code_prefix AS geolocation_zip_code_prefix,
    CASE WHEN regexp_full_match(trim(geolocation_lat, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(geolocation_lat, ' ') AS DOUBLE) END AS geolocation_lat,
    CASE WHEN regexp_full_match(trim(geolocation_lng, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(geolocation_lng, ' ') AS DOUBLE) END AS geolocation_lng,
    geolocation_city AS geolocation_city,
    geolocation_state AS geolocation_state,
    landed_at AS ingest_time
  FROM geo_feed
),
cities AS (SELECT geolocation_zip_code_prefix AS zip, lower(trim(geolocation_city, ' ')) AS city, count(*) AS n FROM g
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL GROUP BY 1, 2),
top AS (SELECT zip, city FROM (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY n DESC, city) AS rn FROM cities) WHERE rn = 1)
SELECT g.geolocation_zip_code_prefix AS zip, count(*) AS points, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng, any_value(top.city) AS city
FROM g LEFT JOIN top ON g.geolocation_zip_code_prefix = top.zip
WHERE g.geolocation_zip_code_prefix IS NOT NULL
GROUP BY 1
