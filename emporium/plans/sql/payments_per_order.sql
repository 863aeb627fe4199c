-- payments_per_order: DuckDB statement of the result over the landed tables.
WITH
t_payment_feed AS (
  SELECT
    order_id AS order_id,
    CASE WHEN regexp_full_match(trim(payment_sequential, ' '), '-?[0-9]+') THEN TRY_CAST(trim(payment_sequential, ' ') AS INTEGER) END AS payment_sequential,
    payment_type AS payment_type,
    CASE WHEN regexp_full_match(trim(payment_installments, ' '), '-?[0-9]+') THEN TRY_CAST(trim(payment_installments, ' ') AS INTEGER) END AS payment_installments,
    CASE WHEN regexp_full_match(trim(payment_value, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(payment_value, ' ') AS DECIMAL(10,2)) END AS payment_value,
    landed_at AS ingest_time
  FROM payment_feed
)
SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value, count(*) AS payment_count
FROM t_payment_feed WHERE order_id IS NOT NULL GROUP BY 1
