-- silver_order_items: DuckDB statement of the result over the landed tables.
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
)
SELECT * FROM t_order_item_feed WHERE order_id IS NOT NULL
