-- fct_order_items_version_inputs: the order item fact with each surrogate key's inputs (business key and
-- version start) in place of the key, as a DuckDB statement over the landed tables.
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
t_order_feed AS (
  SELECT
    order_id AS order_id,
    customer_id AS customer_id,
    order_status AS order_status,
    CASE WHEN regexp_full_match(trim(order_purchase_timestamp, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)') THEN TRY_STRPTIME(substr(trim(order_purchase_timestamp, ' '), 1, 10) || ' ' || substr(trim(order_purchase_timestamp, ' '), 12, 8), '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(trim(order_approved_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)') THEN TRY_STRPTIME(substr(trim(order_approved_at, ' '), 1, 10) || ' ' || substr(trim(order_approved_at, ' '), 12, 8), '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
    CASE WHEN regexp_full_match(trim(order_delivered_carrier_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)') THEN TRY_STRPTIME(substr(trim(order_delivered_carrier_date, ' '), 1, 10) || ' ' || substr(trim(order_delivered_carrier_date, ' '), 12, 8), '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(trim(order_delivered_customer_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)') THEN TRY_STRPTIME(substr(trim(order_delivered_customer_date, ' '), 1, 10) || ' ' || substr(trim(order_delivered_customer_date, ' '), 12, 8), '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(trim(order_estimated_delivery_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)') THEN TRY_STRPTIME(substr(trim(order_estimated_delivery_date, ' '), 1, 10) || ' ' || substr(trim(order_estimated_delivery_date, ' '), 12, 8), '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date,
    landed_at AS ingest_time
  FROM order_feed
),
t_payment_feed AS (
  SELECT
    order_id AS order_id,
    CASE WHEN regexp_full_match(trim(payment_sequential, ' '), '-?[0-9]+') THEN TRY_CAST(trim(payment_sequential, ' ') AS INTEGER) END AS payment_sequential,
    payment_type AS payment_type,
    CASE WHEN regexp_full_match(trim(payment_installments, ' '), '-?[0-9]+') THEN TRY_CAST(trim(payment_installments, ' ') AS INTEGER) END AS payment_installments,
    CASE WHEN regexp_full_match(trim(payment_value, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(payment_value, ' ') AS DECIMAL(10,2)) END AS payment_value,
    landed_at AS ingest_time
  FROM payment_feed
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
so AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_time ASC NULLS FIRST, customer_id ASC NULLS FIRST, order_status ASC NULLS FIRST, order_purchase_timestamp ASC NULLS FIRST, order_approved_at ASC NULLS FIRST, order_delivered_carrier_date ASC NULLS FIRST, order_delivered_customer_date ASC NULLS FIRST, order_estimated_delivery_date ASC NULLS FIRST) AS _rn
    FROM t_order_feed WHERE order_id IS NOT NULL
  ) WHERE _rn = 1
),
sc AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id, customer_id ORDER BY ingest_time ASC NULLS FIRST, customer_zip_code_prefix ASC NULLS FIRST, customer_city ASC NULLS FIRST, customer_state ASC NULLS FIRST) AS _rn
    FROM t_customer_feed WHERE customer_unique_id IS NOT NULL
  ) WHERE _rn = 1
),
sp AS (SELECT DISTINCT product_id FROM t_product_feed WHERE product_id IS NOT NULL),
pay AS (SELECT order_id, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(20,2)) AS total FROM t_payment_feed WHERE order_id IS NOT NULL GROUP BY 1),
ch_rows AS (SELECT r.*, (gz.z IS NOT NULL) AS geo FROM t_customer_feed r LEFT JOIN gz ON r.customer_zip_code_prefix = gz.z WHERE r.customer_unique_id IS NOT NULL),
ch_one AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id, ingest_time ORDER BY customer_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, geo DESC) AS _rn FROM ch_rows) WHERE _rn = 1),
ch_marked AS (SELECT *, (row_number() OVER w = 1 OR customer_id IS DISTINCT FROM lag(customer_id) OVER w OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER w OR customer_city IS DISTINCT FROM lag(customer_city) OVER w OR customer_state IS DISTINCT FROM lag(customer_state) OVER w OR geo IS DISTINCT FROM lag(geo) OVER w) AS opens FROM ch_one WINDOW w AS (PARTITION BY customer_unique_id ORDER BY ingest_time)),
ch_current AS (SELECT customer_unique_id, max(ingest_time) FILTER (WHERE opens) AS start_at FROM ch_marked GROUP BY 1),
sh_rows AS (SELECT r.*, (gz.z IS NOT NULL) AS geo FROM t_seller_feed r LEFT JOIN gz ON r.seller_zip_code_prefix = gz.z WHERE r.seller_id IS NOT NULL),
sh_one AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY seller_id, ingest_time ORDER BY seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST, geo DESC) AS _rn FROM sh_rows) WHERE _rn = 1),
sh_marked AS (SELECT *, (row_number() OVER w = 1 OR seller_zip_code_prefix IS DISTINCT FROM lag(seller_zip_code_prefix) OVER w OR seller_city IS DISTINCT FROM lag(seller_city) OVER w OR seller_state IS DISTINCT FROM lag(seller_state) OVER w OR geo IS DISTINCT FROM lag(geo) OVER w) AS opens FROM sh_one WINDOW w AS (PARTITION BY seller_id ORDER BY ingest_time)),
sh_current AS (SELECT seller_id, max(ingest_time) FILTER (WHERE opens) AS start_at FROM sh_marked GROUP BY 1)
SELECT sc.customer_unique_id, ch.start_at AS customer_start, i.seller_id, sh.start_at AS seller_start,
  i.order_id, i.product_id, i.price, i.freight_value, coalesce(pay.total, CAST(0 AS DECIMAL(20,2))) AS total_payment_value,
  so.order_purchase_timestamp, i.order_item_id
FROM t_order_item_feed i
JOIN so ON i.order_id = so.order_id
JOIN sp ON i.product_id = sp.product_id
JOIN sh_current sh ON i.seller_id = sh.seller_id
JOIN sc ON so.customer_id = sc.customer_id
JOIN ch_current ch ON sc.customer_unique_id = ch.customer_unique_id
LEFT JOIN pay ON i.order_id = pay.order_id
WHERE i.order_id IS NOT NULL
