-- late_rows_by_feed: DuckDB statement of the result over the landed tables.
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
cur0 AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_time DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS _rn
    FROM t_order_feed WHERE order_id IS NOT NULL
  ) WHERE _rn = 1
),
current_orders AS (SELECT * REPLACE (lower(trim(order_status, ' ')) AS order_status) FROM cur0),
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
ct AS (SELECT customer_id, min(order_purchase_timestamp) AS ev FROM current_orders WHERE customer_id IS NOT NULL GROUP BY 1),
ev AS (SELECT 'order_feed' AS feed, ingest_time AS landed, order_purchase_timestamp AS ev FROM t_order_feed UNION ALL SELECT 'order_item_feed', i.ingest_time, o.order_purchase_timestamp FROM t_order_item_feed i LEFT JOIN current_orders o ON i.order_id = o.order_id UNION ALL SELECT 'payment_feed', p.ingest_time, o.order_approved_at FROM t_payment_feed p LEFT JOIN current_orders o ON p.order_id = o.order_id UNION ALL SELECT 'review_feed', ingest_time, review_answer_timestamp FROM t_review_feed UNION ALL SELECT 'customer_feed', c.ingest_time, ct.ev FROM t_customer_feed c LEFT JOIN ct ON c.customer_id = ct.customer_id),
h AS (SELECT feed, landed, ev, (epoch_us(landed) - epoch_us(ev)) / 3600000000.0 AS hours FROM ev)
SELECT feed, CAST(landed AS DATE) AS landing_date, count(*) AS rows, count(ev) AS rows_with_event,
  count(*) FILTER (WHERE hours > 24) AS late_rows, max(hours) AS max_lateness_hours
FROM h GROUP BY 1, 2
