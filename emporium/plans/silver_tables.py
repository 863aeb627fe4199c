"""Silver table jobs over landed feeds.

Each job seeds bronze tables from the landed feed tables and runs the
entity's incremental silver hop (a stream over bronze with its own
checkpoint) into a silver table, then returns that table. Customers and
sellers also load silver geolocations first, for their zip lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans.refresh import Warehouse
from emporium.plans.tables import job_folder

# Bronze feeds (by landing folder) each silver table needs.
NEEDS = {
    "geolocations": ["geolocations"],
    "customers": ["geolocations", "customers"],
    "sellers": ["geolocations", "sellers"],
    "orders": ["orders"],
    "products": ["products"],
    "order_items": ["order_items"],
    "payments": ["order_payments"],
    "reviews": ["order_reviews"],
}


def incremental_silver(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Seed bronze for ``name`` and run its silver hop (and the geolocation
    hop it depends on); return the silver table."""
    wh = Warehouse(spark, "", f"{job_folder(spark, f'silver_{name}')}/warehouse")
    wh.register()
    wh.seed_bronze(base_dir, NEEDS[name])
    wh.load_silver(only=["geolocations"] if name in ("customers", "sellers") else [name])
    if name in ("customers", "sellers"):
        wh.load_silver(only=[name])
    return wh.read("silver", name)


def silver_geolocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geolocation points with a zip and its hash key."""
    return incremental_silver(spark, base_dir, "geolocations")


def silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per (person, customer id) with the geolocation key."""
    return incremental_silver(spark, base_dir, "customers")


def silver_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per seller with the geolocation key."""
    return incremental_silver(spark, base_dir, "sellers")


def silver_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per order."""
    return incremental_silver(spark, base_dir, "orders")


def silver_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per product."""
    return incremental_silver(spark, base_dir, "products")


def silver_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items with an order id, repeats kept."""
    return incremental_silver(spark, base_dir, "order_items")


def silver_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments with an order id, repeats kept."""
    return incremental_silver(spark, base_dir, "payments")


def silver_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with an order id and a review id."""
    return incremental_silver(spark, base_dir, "reviews")
