-- customer_order_summary: DuckDB statement of the result over the landed tables.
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
persons AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingest_time DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) AS _rn
    FROM t_customer_feed WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
  ) WHERE _rn = 1
),
iv AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS v FROM items GROUP BY 1),
po AS (SELECT o.order_id, p.customer_unique_id, o.order_purchase_timestamp FROM current_orders o JOIN persons p ON o.customer_id = p.customer_id WHERE o.order_purchase_timestamp IS NOT NULL),
summary AS (SELECT po.customer_unique_id, count(*) AS orders, min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase, CAST(coalesce(sum(iv.v), 0) AS DECIMAL(20,2)) AS total_spent, count(*) >= 2 AS repeat FROM po LEFT JOIN iv ON po.order_id = iv.order_id GROUP BY 1)
SELECT * FROM summary
