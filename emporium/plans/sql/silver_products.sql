-- silver_products: DuckDB statement of the result over the landed tables.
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
s AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingest_time ASC NULLS FIRST, product_category_name ASC NULLS FIRST, product_name_lenght ASC NULLS FIRST, product_description_lenght ASC NULLS FIRST, product_photos_qty ASC NULLS FIRST, product_weight_g ASC NULLS FIRST, product_length_cm ASC NULLS FIRST, product_height_cm ASC NULLS FIRST, product_width_cm ASC NULLS FIRST) AS _rn
    FROM t_product_feed WHERE product_id IS NOT NULL
  ) WHERE _rn = 1
)
SELECT * FROM s
