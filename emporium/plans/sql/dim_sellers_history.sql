-- dim_sellers_history: type 2 versions with a flag for 'some geolocation has this zip' in place of
-- the zip key, as a DuckDB statement over the landed tables.
WITH
t_seller_feed AS (
  SELECT
    seller_id AS seller_id,
    seller_zip_code_prefix AS seller_zip_code_prefix,
    seller_city AS seller_city,
    seller_state AS seller_state,
    landed_at AS ingest_time
  FROM seller_feed
),
gz AS (SELECT DISTINCT geolocation_zip_code_prefix AS z FROM geo_feed WHERE geolocation_zip_code_prefix IS NOT NULL),
sh_rows AS (SELECT r.*, (gz.z IS NOT NULL) AS geo FROM t_seller_feed r LEFT JOIN gz ON r.seller_zip_code_prefix = gz.z WHERE r.seller_id IS NOT NULL),
sh_one AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY seller_id, ingest_time ORDER BY seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST, geo DESC) AS _rn FROM sh_rows) WHERE _rn = 1),
sh_marked AS (SELECT *, (row_number() OVER w = 1 OR seller_zip_code_prefix IS DISTINCT FROM lag(seller_zip_code_prefix) OVER w OR seller_city IS DISTINCT FROM lag(seller_city) OVER w OR seller_state IS DISTINCT FROM lag(seller_state) OVER w OR geo IS DISTINCT FROM lag(geo) OVER w) AS opens FROM sh_one WINDOW w AS (PARTITION BY seller_id ORDER BY ingest_time)),
sh_current AS (SELECT seller_id, max(ingest_time) FILTER (WHERE opens) AS start_at FROM sh_marked GROUP BY 1),
sh_started AS (SELECT *, max(CASE WHEN opens THEN ingest_time END) OVER (PARTITION BY seller_id ORDER BY ingest_time ROWS UNBOUNDED PRECEDING) AS start_at FROM sh_marked),
sh_versions AS (SELECT seller_id, start_at, arg_max(seller_zip_code_prefix, ingest_time) AS seller_zip_code_prefix, arg_max(seller_city, ingest_time) AS seller_city, arg_max(seller_state, ingest_time) AS seller_state, max(ingest_time) AS last_time, arg_max(geo, ingest_time) AS geo FROM sh_started GROUP BY seller_id, start_at)
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, last_time AS ingest_time, geo,
  start_at AS __START_AT, lead(start_at) OVER (PARTITION BY seller_id ORDER BY start_at) AS __END_AT
FROM sh_versions
