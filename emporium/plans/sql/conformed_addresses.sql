WITH parties AS (
    SELECT 'customer' AS party, customer_id AS party_id, landed_at,
           customer_zip_code_prefix AS z, customer_city AS c, customer_state AS s FROM customer_feed
    UNION ALL
    SELECT 'seller', seller_id, landed_at, seller_zip_code_prefix, seller_city, seller_state FROM seller_feed
), formed AS (
    SELECT party, party_id, landed_at,
           CASE WHEN regexp_full_match(trim(z), '[0-9]{1,5}') THEN lpad(trim(z), 5, '0') END AS zip,
           nullif(lower(trim(c)), '') AS city, nullif(upper(trim(s)), '') AS state
    FROM parties WHERE party_id IS NOT NULL
), latest AS (
    SELECT * FROM formed
    QUALIFY row_number() OVER (PARTITION BY party, party_id ORDER BY landed_at DESC,
        zip DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST) = 1
), points AS (
    SELECT CASE WHEN regexp_full_match(trim(geolocation_zip_code_prefix), '[0-9]{1,5}')
                THEN lpad(trim(geolocation_zip_code_prefix), 5, '0') END AS zip,
           nullif(lower(trim(geolocation_city)), '') AS city, nullif(upper(trim(geolocation_state)), '') AS state
    FROM geo_feed
), areas AS (
    SELECT zip, city, state FROM points
    WHERE zip IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
    GROUP BY zip, city, state
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city, state) = 1
)
SELECT party, party_id, l.zip, coalesce(a.city, l.city) AS city,
       CASE WHEN a.zip IS NULL THEN l.state ELSE a.state END AS state, a.zip IS NOT NULL AS surveyed
FROM latest l LEFT JOIN areas a ON l.zip = a.zip
