-- merged_dim_payments: DuckDB statement of the result over the landed tables.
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
),
runs AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential, ingest_time ORDER BY payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST) AS _rn FROM t_payment_feed WHERE order_id IS NOT NULL) WHERE _rn = 1),
keyed AS (SELECT order_id, payment_sequential, first_run, payment_type, payment_installments, payment_value FROM (SELECT *, min(ingest_time) OVER (PARTITION BY order_id, payment_sequential) AS first_run, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY ingest_time DESC) AS _last FROM runs WHERE payment_sequential IS NOT NULL) WHERE _last = 1),
unkeyed AS (SELECT order_id, payment_sequential, ingest_time AS first_run, payment_type, payment_installments, payment_value FROM runs WHERE payment_sequential IS NULL),
allrows AS (SELECT * FROM keyed UNION ALL SELECT * FROM unkeyed)
SELECT row_number() OVER (ORDER BY first_run, order_id, payment_sequential NULLS LAST) AS payment_sk,
  order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM allrows
