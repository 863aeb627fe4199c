-- daily_order_backlog: DuckDB statement of the result over the landed tables.
-- Compares every order with every day.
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
o AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_approved_at AS DATE) AS approved,
    CAST(order_delivered_carrier_date AS DATE) AS shipped, CAST(order_delivered_customer_date AS DATE) AS delivered,
    CAST(order_estimated_delivery_date AS DATE) AS estimated
  FROM current_orders
  WHERE order_purchase_timestamp IS NOT NULL
    AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)
),
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(bought) FROM o),
    (SELECT CAST(max(landed_at) AS DATE) FROM order_feed), INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT day, CASE WHEN shipped <= day THEN 'shipped' WHEN approved <= day THEN 'approved' ELSE 'purchased' END AS stage,
  count(*) AS orders, count(*) FILTER (WHERE estimated < day) AS overdue
FROM days JOIN o ON bought <= day AND (delivered IS NULL OR day < delivered)
GROUP BY 1, 2
