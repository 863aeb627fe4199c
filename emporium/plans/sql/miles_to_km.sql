-- miles_to_km: DuckDB statement of the result over the landed tables.
SELECT l_orderkey, l_linenumber, CAST(l_quantity * 1.60934 AS FLOAT) AS distance_km FROM lineitem
