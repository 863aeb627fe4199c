-- monthly_revenue_by_category: DuckDB statement of the result over the landed tables.
WITH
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
cur0 AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_time DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS _rn
    FROM t_order_feed WHERE order_id IS NOT NULL
  ) WHERE _rn = 1
),
current_orders AS (SELECT * REPLACE (lower(trim(order_status, ' ')) AS order_status) FROM cur0),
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
prod_cat AS (SELECT p.product_id, t.en AS category_english FROM prod0 p LEFT JOIN transl t ON lower(trim(p.product_category_name, ' ')) = t.k)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, pc.category_english,
  count(*) AS items,
  CAST(coalesce(sum(i.price), 0) AS DECIMAL(20,2)) AS revenue,
  CAST(coalesce(sum(i.freight_value), 0) AS DECIMAL(20,2)) AS freight
FROM items i JOIN current_orders o ON i.order_id = o.order_id
LEFT JOIN prod_cat pc ON i.product_id = pc.product_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
