-- review_score_by_category: DuckDB statement of the result over the landed tables.
WITH
t_order_item_feed AS (
  SELECT
    order_id AS order_id,
    CASE WHEN regexp_full_match(trim(order_item_id, ' '), '-?[0-9]+') THEN TRY_CAST(trim(order_item_id, ' ') AS INTEGER) END AS order_item_id,
    product_id AS product_id,
    seller_id AS seller_id,
    CASE WHEN regexp_full_match(trim(shipping_limit_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)') THEN TRY_STRPTIME(substr(trim(shipping_limit_date, ' '), 1, 10) || ' ' || substr(trim(shipping_limit_date, ' '), 12, 8), '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
    CASE WHEN regexp_full_match(trim(price, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END AS price,
    CASE WHEN regexp_full_match(trim(freight_value, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(freight_value, ' ') AS DECIMAL(10,2)) END AS freight_value,
    landed_at AS ingest_time
  FROM order_item_feed
),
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
t_category_names AS (
  SELECT
    product_category_name AS product_category_name,
    product_category_name_english AS product_category_name_english,
    landed_at AS ingest_time
  FROM category_names
),
t_review_feed AS (
  SELECT
    review_id AS review_id,
    order_id AS order_id,
    CASE WHEN regexp_full_match(trim(review_score, ' '), '-?[0-9]+') THEN TRY_CAST(trim(review_score, ' ') AS INTEGER) END AS review_score,
    review_comment_title AS review_comment_title,
    review_comment_message AS review_comment_message,
    CASE WHEN regexp_full_match(trim(review_creation_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)') THEN TRY_STRPTIME(substr(trim(review_creation_date, ' '), 1, 10) || ' ' || substr(trim(review_creation_date, ' '), 12, 8), '%Y-%m-%d %H:%M:%S') END AS review_creation_date,
    CASE WHEN regexp_full_match(trim(review_answer_timestamp, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)') THEN TRY_STRPTIME(substr(trim(review_answer_timestamp, ' '), 1, 10) || ' ' || substr(trim(review_answer_timestamp, ' '), 12, 8), '%Y-%m-%d %H:%M:%S') END AS review_answer_timestamp,
    landed_at AS ingest_time
  FROM review_feed
),
items AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingest_time ASC NULLS FIRST, product_id ASC NULLS FIRST, seller_id ASC NULLS FIRST, shipping_limit_date ASC NULLS FIRST, price ASC NULLS FIRST, freight_value ASC NULLS FIRST) AS _rn
    FROM t_order_item_feed WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  ) WHERE _rn = 1
),
prod0 AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingest_time ASC NULLS FIRST, product_category_name ASC NULLS FIRST, product_name_lenght ASC NULLS FIRST, product_description_lenght ASC NULLS FIRST, product_photos_qty ASC NULLS FIRST, product_weight_g ASC NULLS FIRST, product_length_cm ASC NULLS FIRST, product_height_cm ASC NULLS FIRST, product_width_cm ASC NULLS FIRST) AS _rn
    FROM t_product_feed WHERE product_id IS NOT NULL
  ) WHERE _rn = 1
),
transl AS (SELECT lower(trim(product_category_name, ' ')) AS k, min(trim(product_category_name_english, ' ')) AS en FROM t_category_names GROUP BY 1),
prod_cat AS (SELECT p.product_id, t.en AS category_english FROM prod0 p LEFT JOIN transl t ON lower(trim(p.product_category_name, ' ')) = t.k),
review_pairs AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id, order_id ORDER BY ingest_time ASC NULLS FIRST, review_score ASC NULLS FIRST, review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST, review_creation_date ASC NULLS FIRST, review_answer_timestamp ASC NULLS FIRST) AS _rn
    FROM t_review_feed WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IS NOT NULL
  ) WHERE _rn = 1
),
oc AS (SELECT DISTINCT i.order_id, pc.category_english FROM items i LEFT JOIN prod_cat pc ON i.product_id = pc.product_id)
SELECT oc.category_english, count(*) AS reviews, avg(r.review_score) AS avg_score,
  CAST(count(*) FILTER (WHERE r.review_score <= 2) AS DOUBLE) / count(*) AS low_share
FROM review_pairs r JOIN oc ON r.order_id = oc.order_id
GROUP BY 1
