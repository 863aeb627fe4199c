"""Entity views shared by the analytics marts, read from landed feeds.

- an order's *current row*: its latest-landed typed row (ties: greatest row),
  with the status trimmed and lower-cased;
- *items*: one row per (order_id, order_item_id), the earliest landed (ties:
  least row);
- a customer id's latest row, state and person;
- a product's category (earliest-landed row) and its English name.

All picks are grouped aggregates over structs, so they combine on the map side
before shuffling (see :mod:`emporium.operators.rows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.feeds import (
    CATEGORY_NAMES, CUSTOMERS, GEOLOCATIONS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS,
    REVIEWS, SELLERS,
)
from emporium.operators.rows import earliest_row, latest_row
from emporium.sources.landed import landed_typed


def normalized_key(text):
    """Trimmed, lower-cased text used to match category names."""
    return F.lower(F.trim(text))


class Entities:
    """Typed entity views over the landed feed tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def typed(self, feed, full: bool = False) -> DataFrame:
        return landed_typed(self.spark, self.base_dir, feed, full=full)

    def current_orders(self) -> DataFrame:
        rows = self.typed(ORDERS).where(F.col("order_id").isNotNull())
        current = latest_row(rows, ["order_id"])
        return current.withColumn("order_status", F.lower(F.trim("order_status")))

    def purchased_orders(self) -> DataFrame:
        """Current order rows that have a purchase time."""
        return self.current_orders().where(F.col("order_purchase_timestamp").isNotNull())

    def items(self) -> DataFrame:
        rows = self.typed(ORDER_ITEMS).where(
            F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
        return earliest_row(rows, ["order_id", "order_item_id"])

    def payments(self) -> DataFrame:
        rows = self.typed(PAYMENTS).where(
            F.col("order_id").isNotNull() & F.col("payment_sequential").isNotNull())
        return earliest_row(rows, ["order_id", "payment_sequential"])

    def review_pairs(self) -> DataFrame:
        """Distinct (review_id, order_id) pairs with a score: the earliest
        landed scored row of each pair."""
        rows = self.typed(REVIEWS).where(
            F.col("review_id").isNotNull() & F.col("order_id").isNotNull()
            & F.col("review_score").isNotNull())
        return earliest_row(rows, ["review_id", "order_id"])

    def customer_latest(self) -> DataFrame:
        """Per customer id, its latest-landed row, with the state trimmed and
        upper-cased."""
        rows = self.typed(CUSTOMERS).where(F.col("customer_id").isNotNull())
        latest = latest_row(rows, ["customer_id"])
        return latest.withColumn("customer_state", F.upper(F.trim("customer_state")))

    def customer_states(self) -> DataFrame:
        return self.customer_latest().select("customer_id", "customer_state")

    def customer_persons(self) -> DataFrame:
        """Per customer id, the person of its latest-landed row that names one."""
        rows = self.typed(CUSTOMERS).where(
            F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
        return latest_row(rows, ["customer_id"]).select("customer_id", "customer_unique_id")

    def seller_latest(self) -> DataFrame:
        rows = self.typed(SELLERS).where(F.col("seller_id").isNotNull())
        latest = latest_row(rows, ["seller_id"])
        return latest.withColumn("seller_state", F.upper(F.trim("seller_state")))

    def translations(self) -> DataFrame:
        """English name per normalised category key; the least if several."""
        rows = self.typed(CATEGORY_NAMES)
        return rows.groupBy(normalized_key(F.col("product_category_name")).alias("_category_key")) \
            .agg(F.min(F.trim("product_category_name_english")).alias("category_english"))

    def product_categories(self) -> DataFrame:
        """Per product: the category of its earliest-landed row and its
        English name (NULL when untranslated)."""
        rows = self.typed(PRODUCTS).where(F.col("product_id").isNotNull())
        first = earliest_row(rows, ["product_id"]).select("product_id", "product_category_name")
        names = self.translations()
        joined = first.join(
            names, normalized_key(first["product_category_name"]) == names["_category_key"], "left")
        return joined.select("product_id", "product_category_name", "category_english")

    def geolocations(self) -> DataFrame:
        """Typed surveyed points (coordinates as DOUBLE)."""
        return self.typed(GEOLOCATIONS, full=True)

    def zip_centres(self) -> DataFrame:
        """Mean position per exact zip text; misfit coordinates skipped."""
        return self.geolocations().where(F.col("geolocation_zip_code_prefix").isNotNull()) \
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip")) \
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def month_of(ts) -> F.Column:
    """UTC 'YYYY-MM' of a timestamp (sessions run in UTC)."""
    return F.date_format(ts, "yyyy-MM")


def delivery_columns() -> list:
    """Delivered flag, delivery days and late flag of a current order row."""
    delivered = (F.col("order_status") == "delivered") & F.col(
        "order_delivered_customer_date").isNotNull()
    days = (F.unix_micros("order_delivered_customer_date")
            - F.unix_micros("order_purchase_timestamp")) / F.lit(86_400_000_000)
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return [delivered.alias("delivered"), days.cast("double").alias("delivery_days"),
            F.coalesce(late, F.lit(False)).alias("late")]
