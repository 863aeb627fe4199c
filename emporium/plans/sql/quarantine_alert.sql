-- quarantine_alert: DuckDB statement of the result over the landed tables.
SELECT 'order_feed' AS feed, src_file, count(*) AS rows, count(*) FILTER (WHERE NOT (order_id IS NOT NULL)) AS invalid, CAST(count(*) FILTER (WHERE NOT (order_id IS NOT NULL)) AS DOUBLE) / count(*) AS invalid_share, CAST(count(*) FILTER (WHERE NOT (order_id IS NOT NULL)) AS DOUBLE) / count(*) > 0.1 AS alert FROM order_feed GROUP BY src_file
UNION ALL
SELECT 'order_item_feed' AS feed, src_file, count(*) AS rows, count(*) FILTER (WHERE NOT (order_id IS NOT NULL)) AS invalid, CAST(count(*) FILTER (WHERE NOT (order_id IS NOT NULL)) AS DOUBLE) / count(*) AS invalid_share, CAST(count(*) FILTER (WHERE NOT (order_id IS NOT NULL)) AS DOUBLE) / count(*) > 0.1 AS alert FROM order_item_feed GROUP BY src_file
UNION ALL
SELECT 'payment_feed' AS feed, src_file, count(*) AS rows, count(*) FILTER (WHERE NOT (order_id IS NOT NULL)) AS invalid, CAST(count(*) FILTER (WHERE NOT (order_id IS NOT NULL)) AS DOUBLE) / count(*) AS invalid_share, CAST(count(*) FILTER (WHERE NOT (order_id IS NOT NULL)) AS DOUBLE) / count(*) > 0.1 AS alert FROM payment_feed GROUP BY src_file
UNION ALL
SELECT 'review_feed' AS feed, src_file, count(*) AS rows, count(*) FILTER (WHERE NOT (order_id IS NOT NULL AND review_id IS NOT NULL)) AS invalid, CAST(count(*) FILTER (WHERE NOT (order_id IS NOT NULL AND review_id IS NOT NULL)) AS DOUBLE) / count(*) AS invalid_share, CAST(count(*) FILTER (WHERE NOT (order_id IS NOT NULL AND review_id IS NOT NULL)) AS DOUBLE) / count(*) > 0.1 AS alert FROM review_feed GROUP BY src_file
UNION ALL
SELECT 'product_feed' AS feed, src_file, count(*) AS rows, count(*) FILTER (WHERE NOT (product_id IS NOT NULL)) AS invalid, CAST(count(*) FILTER (WHERE NOT (product_id IS NOT NULL)) AS DOUBLE) / count(*) AS invalid_share, CAST(count(*) FILTER (WHERE NOT (product_id IS NOT NULL)) AS DOUBLE) / count(*) > 0.1 AS alert FROM product_feed GROUP BY src_file
UNION ALL
SELECT 'geo_feed' AS feed, src_file, count(*) AS rows, count(*) FILTER (WHERE NOT (geolocation_zip_code_prefix IS NOT NULL)) AS invalid, CAST(count(*) FILTER (WHERE NOT (geolocation_zip_code_prefix IS NOT NULL)) AS DOUBLE) / count(*) AS invalid_share, CAST(count(*) FILTER (WHERE NOT (geolocation_zip_code_prefix IS NOT NULL)) AS DOUBLE) / count(*) > 0.1 AS alert FROM geo_feed GROUP BY src_file
