"""Silver: cleaned entity tables built from bronze rows.

Each builder takes bronze rows of one feed (typed business columns plus
``ingest_time``; extra bronze columns are ignored) and returns the silver
rows. Rules are applied before deduplication, so rows failing a rule never
shadow a valid row. The same builders serve the batch publish and each
micro-batch of the incremental load (:mod:`emporium.plans.refresh`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.feeds import (
    CUSTOMERS, GEOLOCATIONS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS,
    SELLERS, Feed,
)
from emporium.functions.keys import zip_key
from emporium.operators import quality
from emporium.operators.rows import earliest_row

GEO_ZIP = "geolocation_zip_code_prefix"


def _cols(feed: Feed) -> list[str]:
    return [*feed.names, "ingest_time"]


def silver_geolocations(bronze: DataFrame) -> DataFrame:
    """Points with a zip, each with the zip's hash key; repeats kept."""
    kept = quality.expect_all_or_drop(bronze.select(*_cols(GEOLOCATIONS)),
                                      [quality.VALID_ZIP_CODE])
    return kept.select(*GEOLOCATIONS.names, zip_key(F.col(GEO_ZIP)).alias("geolocation_sk"),
                       "ingest_time")


def zip_lookup(geolocations: DataFrame) -> DataFrame:
    """Distinct zip texts of silver geolocations with their key.

    Distinct first, so a zip surveyed many times matches each row once. The
    lookup is bounded by the number of zip areas; adaptive execution
    broadcasts it when its measured size is small and shuffles otherwise.
    """
    return geolocations.select(F.col(GEO_ZIP).alias("_zip")).distinct().select(
        "_zip", zip_key(F.col("_zip")).alias("geolocation_sk"))


def with_geolocation_key(df: DataFrame, zip_col: str, lookup: DataFrame) -> DataFrame:
    """Left-join the zip lookup: the key when some geolocation has exactly the
    row's zip text, else NULL."""
    joined = df.join(lookup, df[zip_col] == lookup["_zip"], "left")
    return joined.drop("_zip")


def first_customers(bronze: DataFrame) -> DataFrame:
    """One row per (person, customer id): the earliest landed."""
    rows = bronze.select(*_cols(CUSTOMERS)).where(F.col("customer_unique_id").isNotNull())
    return earliest_row(rows, ["customer_unique_id", "customer_id"])


def first_sellers(bronze: DataFrame) -> DataFrame:
    """One row per seller: the earliest landed."""
    rows = bronze.select(*_cols(SELLERS)).where(F.col("seller_id").isNotNull())
    return earliest_row(rows, ["seller_id"])


def silver_customers(bronze: DataFrame, geolocations: DataFrame) -> DataFrame:
    """First customer rows with the geolocation key."""
    out = with_geolocation_key(first_customers(bronze), "customer_zip_code_prefix", zip_lookup(geolocations))
    return out.select(*_cols(CUSTOMERS), "geolocation_sk")


def silver_sellers(bronze: DataFrame, geolocations: DataFrame) -> DataFrame:
    """First seller rows with the geolocation key."""
    out = with_geolocation_key(first_sellers(bronze), "seller_zip_code_prefix", zip_lookup(geolocations))
    return out.select(*_cols(SELLERS), "geolocation_sk")


def silver_orders(bronze: DataFrame) -> DataFrame:
    """One row per order: the earliest landed; later status rows never replace it."""
    rows = quality.expect_all_or_drop(bronze.select(*_cols(ORDERS)), [quality.VALID_ORDER_ID])
    return earliest_row(rows, ["order_id"])


def silver_products(bronze: DataFrame) -> DataFrame:
    """One row per product: the earliest landed; later corrections never replace it."""
    rows = quality.expect_all_or_drop(bronze.select(*_cols(PRODUCTS)),
                                      [quality.VALID_PRODUCT_ID])
    return earliest_row(rows, ["product_id"])


def silver_order_items(bronze: DataFrame) -> DataFrame:
    """Items with an order id; repeats, orphans and misfit NULLs kept."""
    return quality.expect_all_or_drop(bronze.select(*_cols(ORDER_ITEMS)),
                                      [quality.VALID_ORDER_ID])


def silver_payments(bronze: DataFrame) -> DataFrame:
    """Payments with an order id; repeats kept."""
    return quality.expect_all_or_drop(bronze.select(*_cols(PAYMENTS)),
                                      [quality.VALID_ORDER_ID])


def silver_reviews(bronze: DataFrame) -> DataFrame:
    """Reviews with both an order id and a review id; text kept byte for byte."""
    return quality.expect_all_or_drop(bronze.select(*_cols(REVIEWS)),
                                      [quality.VALID_ORDER_ID, quality.VALID_REVIEW_ID])
