"""Streaming jobs over the landed feeds, as (spark, base_dir) functions that
return each stream's final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.feeds import CUSTOMERS, GEOLOCATIONS, ORDERS
from emporium.session import configure
from emporium.sources.landed import landed_typed
from emporium.streaming import customers, orders


def streaming_orders_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per purchase hour, dropping rows behind a two-day watermark."""
    configure(spark)
    return orders.hourly_order_counts(landed_typed(spark, base_dir, ORDERS), delay_days=2)


def streaming_dedup_within_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows with repeats inside a seven-day watermark dropped."""
    configure(spark)
    typed = landed_typed(spark, base_dir, ORDERS)
    return orders.dedup_within_watermark(typed, [*ORDERS.names, "ingest_time"], delay_days=7)


def stream_stream_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with geolocation keys matched within a one-year landing window."""
    configure(spark)
    return customers.customers_with_geo(landed_typed(spark, base_dir, CUSTOMERS),
                                        landed_typed(spark, base_dir, GEOLOCATIONS))
