-- payment_mix_by_type: DuckDB statement of the result over the landed tables.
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
pays AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY ingest_time ASC NULLS FIRST, payment_type ASC NULLS FIRST, payment_installments ASC NULLS FIRST, payment_value ASC NULLS FIRST) AS _rn
    FROM t_payment_feed WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  ) WHERE _rn = 1
)
SELECT lower(trim(payment_type, ' ')) AS payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
  CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value, avg(payment_installments) AS avg_installments
FROM pays GROUP BY 1
