"""The landing feeds: their business columns, which columns take a typed
reading, and how a landed feed table is read.

A landed feed table holds one row per landed CSV record (or JSON page) with
``src_file``, the landing file's path, and ``landed_at``, when that file
landed. Business columns are text exactly as landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

STRING = "string"
INT = "int"
DECIMAL = "decimal"
DOUBLE = "double"
TIMESTAMP = "timestamp"

# Spark SQL type of each typed reading.
SQL_TYPES = {
    STRING: "string",
    INT: "int",
    DECIMAL: "decimal(10,2)",
    DOUBLE: "double",
    TIMESTAMP: "timestamp",
}

SOURCE_FILE = "src_file"
LANDED_AT = "landed_at"


@dataclass(frozen=True)
class Feed:
    """One landing feed: table name, landing folder and typed columns."""

    name: str
    folder: str
    columns: tuple[tuple[str, str], ...]
    bronze_typed: bool = True

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def kind(self, column: str) -> str:
        return dict(self.columns)[column]

    def bronze_kind(self, column: str) -> str:
        """Kind used in bronze: feeds ingested as text keep every column a string."""
        return self.kind(column) if self.bronze_typed else STRING

    def ddl(self, typed: bool = True) -> str:
        kinds = self.columns if typed else [(c, STRING) for c in self.names]
        return ", ".join(f"`{c}` {SQL_TYPES[k]}" for c, k in kinds)


ORDERS = Feed("order_feed", "orders", (
    ("order_id", STRING),
    ("customer_id", STRING),
    ("order_status", STRING),
    ("order_purchase_timestamp", TIMESTAMP),
    ("order_approved_at", TIMESTAMP),
    ("order_delivered_carrier_date", TIMESTAMP),
    ("order_delivered_customer_date", TIMESTAMP),
    ("order_estimated_delivery_date", TIMESTAMP),
))

ORDER_ITEMS = Feed("order_item_feed", "order_items", (
    ("order_id", STRING),
    ("order_item_id", INT),
    ("product_id", STRING),
    ("seller_id", STRING),
    ("shipping_limit_date", TIMESTAMP),
    ("price", DECIMAL),
    ("freight_value", DECIMAL),
))

PAYMENTS = Feed("payment_feed", "order_payments", (
    ("order_id", STRING),
    ("payment_sequential", INT),
    ("payment_type", STRING),
    ("payment_installments", INT),
    ("payment_value", DECIMAL),
))

REVIEWS = Feed("review_feed", "order_reviews", (
    ("review_id", STRING),
    ("order_id", STRING),
    ("review_score", INT),
    ("review_comment_title", STRING),
    ("review_comment_message", STRING),
    ("review_creation_date", TIMESTAMP),
    ("review_answer_timestamp", TIMESTAMP),
))

CUSTOMERS = Feed("customer_feed", "customers", (
    ("customer_id", STRING),
    ("customer_unique_id", STRING),
    ("customer_zip_code_prefix", STRING),
    ("customer_city", STRING),
    ("customer_state", STRING),
))

SELLERS = Feed("seller_feed", "sellers", (
    ("seller_id", STRING),
    ("seller_zip_code_prefix", STRING),
    ("seller_city", STRING),
    ("seller_state", STRING),
))

PRODUCTS = Feed("product_feed", "products", (
    ("product_id", STRING),
    ("product_category_name", STRING),
    ("product_name_lenght", INT),
    ("product_description_lenght", INT),
    ("product_photos_qty", INT),
    ("product_weight_g", INT),
    ("product_length_cm", INT),
    ("product_height_cm", INT),
    ("product_width_cm", INT),
))

# Geolocations carry coordinates, but bronze keeps them as text; analytics
# read them as DOUBLE.
GEOLOCATIONS = Feed("geo_feed", "geolocations", (
    ("geolocation_zip_code_prefix", STRING),
    ("geolocation_lat", DOUBLE),
    ("geolocation_lng", DOUBLE),
    ("geolocation_city", STRING),
    ("geolocation_state", STRING),
), bronze_typed=False)

CATEGORY_NAMES = Feed("category_names", "category_name", (
    ("product_category_name", STRING),
    ("product_category_name_english", STRING),
))

CSV_FEEDS: tuple[Feed, ...] = (
    ORDERS, ORDER_ITEMS, PAYMENTS, REVIEWS, CUSTOMERS, SELLERS, PRODUCTS,
    GEOLOCATIONS, CATEGORY_NAMES,
)
BY_NAME = {f.name: f for f in CSV_FEEDS}

CONTACT_PAGES = "contact_pages"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table (a Parquet dataset named ``name``) from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    """Read a landed feed table: its business columns plus src_file and landed_at."""
    return read_table(spark, base_dir, feed.name).select(
        *feed.names, SOURCE_FILE, LANDED_AT)
