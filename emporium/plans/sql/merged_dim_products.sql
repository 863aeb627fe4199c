-- merged_dim_products: DuckDB statement of the result over the landed tables.
WITH
t_product_feed AS (
  SELECT
    product_id AS product_id,
    product_category_name AS product_category_name,
    CASE WHEN regexp_full_match(trim(product_name_lenght, ' '), '-?[0-9]+') THEN TRY_CAST(trim(product_name_lenght, ' ') AS INTEGER) END AS product_name_lenght,
    CASE WHEN regexp_full_match(trim(product_description_lenght, ' '), '-?[0-9]+') THEN TRY_CAST(trim(product_description_lenght, ' ') AS INTEGER) END AS product_description_lenght,
    CASE WHEN regexp_full_match(trim(product_photos_qty, ' '), '-?[0-9]+') THEN TRY_CAST(trim(product_photos_qty, ' ') AS INTEGER) END AS product_photos_qty,
    CASE WHEN regexp_full_match(trim(product_weight_g, ' '), '-?[0-9]+') THEN TRY_CAST(trim(product_weight_g, ' ') AS INTEGER) END AS product_weight_g,
    CASE WHEN regexp_full_match(trim(product_length_cm, ' '), '-?[0-9]+') THEN TRY_CAST(trim(product_length_cm, ' ') AS INTEGER) END AS product_length_cm,
    CASE WHEN regexp_full_match(trim(product_height_cm, ' '), '-?[0-9]+') THEN TRY_CAST(trim(product_height_cm, ' ') AS INTEGER) END AS product_height_cm,
    CASE WHEN regexp_full_match(trim(product_width_cm, ' '), '-?[0-9]+') THEN TRY_CAST(trim(product_width_cm, ' ') AS INTEGER) END AS product_width_cm,
    landed_at AS ingest_time
  FROM product_feed
),
runs AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id, ingest_time ORDER BY product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST) AS _rn FROM t_product_feed WHERE product_id IS NOT NULL) WHERE _rn = 1),
firsts AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingest_time) AS _rn FROM runs) WHERE _rn = 1),
lasts AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingest_time DESC) AS _rn FROM runs) WHERE _rn = 1),
t_category_names AS (
  SELECT
    product_category_name AS product_category_name,
    product_category_name_english AS product_category_name_english,
    landed_at AS ingest_time
  FROM category_names
),
tr AS (SELECT lower(trim(product_category_name, ' ')) AS k, min(trim(product_category_name_english, ' ')) AS en FROM t_category_names GROUP BY 1),
m AS (SELECT row_number() OVER (ORDER BY f.ingest_time, f.product_id) AS product_sk, f.product_id, l.product_category_name, l.product_name_lenght, l.product_description_lenght, l.product_photos_qty, l.product_weight_g, l.product_length_cm, l.product_height_cm, l.product_width_cm
FROM firsts f JOIN lasts l ON f.product_id = l.product_id)
SELECT m.*, tr.en AS product_category_name_english FROM m LEFT JOIN tr ON lower(trim(m.product_category_name, ' ')) = tr.k
