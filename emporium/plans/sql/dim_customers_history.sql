-- dim_customers_history: type 2 versions with a flag for 'some geolocation has this zip' in place of
-- the zip key, as a DuckDB statement over the landed tables.
WITH
t_customer_feed AS (
  SELECT
    customer_id AS customer_id,
    customer_unique_id AS customer_unique_id,
    customer_zip_code_prefix AS customer_zip_code_prefix,
    customer_city AS customer_city,
    customer_state AS customer_state,
    landed_at AS ingest_time
  FROM customer_feed
),
gz AS (SELECT DISTINCT geolocation_zip_code_prefix AS z FROM geo_feed WHERE geolocation_zip_code_prefix IS NOT NULL),
ch_rows AS (SELECT r.*, (gz.z IS NOT NULL) AS geo FROM t_customer_feed r LEFT JOIN gz ON r.customer_zip_code_prefix = gz.z WHERE r.customer_unique_id IS NOT NULL),
ch_one AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id, ingest_time ORDER BY customer_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, geo DESC) AS _rn FROM ch_rows) WHERE _rn = 1),
ch_marked AS (SELECT *, (row_number() OVER w = 1 OR customer_id IS DISTINCT FROM lag(customer_id) OVER w OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER w OR customer_city IS DISTINCT FROM lag(customer_city) OVER w OR customer_state IS DISTINCT FROM lag(customer_state) OVER w OR geo IS DISTINCT FROM lag(geo) OVER w) AS opens FROM ch_one WINDOW w AS (PARTITION BY customer_unique_id ORDER BY ingest_time)),
ch_current AS (SELECT customer_unique_id, max(ingest_time) FILTER (WHERE opens) AS start_at FROM ch_marked GROUP BY 1),
ch_started AS (SELECT *, max(CASE WHEN opens THEN ingest_time END) OVER (PARTITION BY customer_unique_id ORDER BY ingest_time ROWS UNBOUNDED PRECEDING) AS start_at FROM ch_marked),
ch_versions AS (SELECT customer_unique_id, start_at, arg_max(customer_id, ingest_time) AS customer_id, arg_max(customer_zip_code_prefix, ingest_time) AS customer_zip_code_prefix, arg_max(customer_city, ingest_time) AS customer_city, arg_max(customer_state, ingest_time) AS customer_state, max(ingest_time) AS last_time, arg_max(geo, ingest_time) AS geo FROM ch_started GROUP BY customer_unique_id, start_at)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, last_time AS ingest_time, geo,
  start_at AS __START_AT, lead(start_at) OVER (PARTITION BY customer_unique_id ORDER BY start_at) AS __END_AT
FROM ch_versions
