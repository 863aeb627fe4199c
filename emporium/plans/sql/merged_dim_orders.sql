-- merged_dim_orders: DuckDB statement of the result over the landed tables.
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
runs AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id, ingest_time ORDER BY customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS _rn FROM t_order_feed WHERE order_id IS NOT NULL) WHERE _rn = 1),
firsts AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_time) AS _rn FROM runs) WHERE _rn = 1),
lasts AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_time DESC) AS _rn FROM runs) WHERE _rn = 1)
SELECT row_number() OVER (ORDER BY f.ingest_time, f.order_id) AS order_sk, f.order_id, f.customer_id, l.order_status, l.order_purchase_timestamp, l.order_approved_at, l.order_delivered_carrier_date, l.order_delivered_customer_date, l.order_estimated_delivery_date
FROM firsts f JOIN lasts l ON f.order_id = l.order_id
