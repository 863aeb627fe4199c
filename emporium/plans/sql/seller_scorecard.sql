-- seller_scorecard: DuckDB statement of the result over the landed tables.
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
review_pairs AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id, order_id ORDER BY ingest_time ASC NULLS FIRST, review_score ASC NULLS FIRST, review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST, review_creation_date ASC NULLS FIRST, review_answer_timestamp ASC NULLS FIRST) AS _rn
    FROM t_review_feed WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IS NOT NULL
  ) WHERE _rn = 1
),
delivered_orders AS (
  SELECT o.order_id, o.customer_id,
    (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS delivery_days,
    coalesce(CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE), false) AS late
  FROM current_orders o
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
),
so AS (SELECT DISTINCT seller_id, order_id FROM items WHERE seller_id IS NOT NULL),
agg AS (SELECT seller_id, count(*) AS items, CAST(sum(price) AS DECIMAL(20,2)) AS revenue FROM items WHERE seller_id IS NOT NULL GROUP BY 1),
rv AS (SELECT so.seller_id, avg(r.review_score) AS avg_review_score FROM so JOIN review_pairs r ON so.order_id = r.order_id GROUP BY 1),
dl AS (SELECT so.seller_id, count(*) AS delivered, count(*) FILTER (WHERE d.late) AS late FROM so JOIN delivered_orders d ON so.order_id = d.order_id GROUP BY 1),
oc AS (SELECT seller_id, count(*) AS orders FROM so GROUP BY 1)
SELECT a.seller_id, a.items, oc.orders, a.revenue, CAST(rv.avg_review_score AS DOUBLE) AS avg_review_score,
  CAST(dl.late AS DOUBLE) / dl.delivered AS late_share
FROM agg a JOIN oc USING (seller_id) LEFT JOIN rv USING (seller_id) LEFT JOIN dl USING (seller_id)
