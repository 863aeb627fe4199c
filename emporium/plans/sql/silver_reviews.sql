-- silver_reviews: DuckDB statement of the result over the landed tables.
WITH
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
)
SELECT * FROM t_review_feed WHERE order_id IS NOT NULL AND review_id IS NOT NULL
