-- revenue_restatement: DuckDB statement of the result over the landed tables.
-- Chooses the item and order rows anew for every date.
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
last AS (SELECT max(landed_at) AS latest FROM (SELECT landed_at FROM order_feed UNION ALL SELECT landed_at FROM order_item_feed)),
dates AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2000-01-01', date_trunc('month', CAST((SELECT latest FROM last) AS TIMESTAMP))
    + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS as_of
),
cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT as_of, t.*, row_number() OVER (PARTITION BY as_of, order_id ORDER BY ingest_time DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS _rn
    FROM dates JOIN t_order_feed t ON CAST(t.ingest_time AS TIMESTAMP) < as_of WHERE order_id IS NOT NULL
  ) WHERE _rn = 1
),
items AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT as_of, t.*, row_number() OVER (PARTITION BY as_of, order_id, order_item_id ORDER BY ingest_time ASC NULLS FIRST, product_id ASC NULLS FIRST, seller_id ASC NULLS FIRST, shipping_limit_date ASC NULLS FIRST, price ASC NULLS FIRST, freight_value ASC NULLS FIRST) AS _rn
    FROM dates JOIN t_order_item_feed t ON CAST(t.ingest_time AS TIMESTAMP) < as_of
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  ) WHERE _rn = 1
),
found AS (
  SELECT CAST(date_trunc('month', c.order_purchase_timestamp) AS DATE) AS first_day, i.as_of, count(*) AS items, sum(i.price) AS revenue
  FROM items i JOIN cur c ON i.as_of = c.as_of AND i.order_id = c.order_id
  WHERE c.order_purchase_timestamp IS NOT NULL AND i.as_of > last_day(CAST(c.order_purchase_timestamp AS DATE))
  GROUP BY 1, 2
),
figures AS (
  SELECT m.first_day, d.as_of, coalesce(f.items, 0) AS items, CAST(coalesce(f.revenue, 0) AS DECIMAL(20,2)) AS revenue
  FROM (SELECT DISTINCT first_day FROM found) m JOIN dates d ON d.as_of > last_day(m.first_day)
  LEFT JOIN found f ON f.first_day = m.first_day AND f.as_of = d.as_of
)
SELECT strftime(first_day, '%Y-%m') AS month, as_of, items, revenue,
  CAST(coalesce(revenue - lag(revenue) OVER (PARTITION BY first_day ORDER BY as_of), 0) AS DECIMAL(20,2)) AS change
FROM figures
