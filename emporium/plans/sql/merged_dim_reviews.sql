-- merged_dim_reviews: DuckDB statement of the result over the landed tables.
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
),
runs AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id, ingest_time ORDER BY order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) AS _rn FROM t_review_feed WHERE review_id IS NOT NULL) WHERE _rn = 1),
firsts AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingest_time) AS _rn FROM runs) WHERE _rn = 1),
lasts AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingest_time DESC) AS _rn FROM runs) WHERE _rn = 1)
SELECT row_number() OVER (ORDER BY f.ingest_time, f.review_id) AS review_sk, f.review_id, l.order_id, l.review_score, l.review_comment_title, l.review_comment_message, l.review_creation_date, l.review_answer_timestamp
FROM firsts f JOIN lasts l ON f.review_id = l.review_id
