"""Gold: the star schema over silver tables.

Dimensions for orders, products, payments and reviews publish silver as it
is; customers and sellers keep type 2 history built from every landed row (no
silver deduplication, so corrections reach the history); the order item fact
joins items to their order, payment total, current seller version, product
and the current version of each person behind the order's customer id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.feeds import (
    CUSTOMERS, GEOLOCATIONS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS, SELLERS,
)
from emporium.functions.keys import version_key
from emporium.operators.history import START_AT, current_versions, scd2_history
from emporium.plans import silver
from emporium.plans.tables import job_folder, layer_root, publish
from emporium.session import configure
from emporium.sources.landed import landed_bronze

FACT_COLUMNS = [
    "customer_sk", "seller_sk", "order_id", "product_id", "price", "freight_value",
    "total_payment_value", "order_purchase_timestamp", "order_item_id",
]

CUSTOMER_TRACKED = ["customer_id", "customer_zip_code_prefix", "customer_city",
                    "customer_state", "geolocation_sk"]
SELLER_TRACKED = ["seller_zip_code_prefix", "seller_city", "seller_state", "geolocation_sk"]


# --- builders over DataFrames ---------------------------------------------

def customer_changes(bronze_customers: DataFrame, geolocations: DataFrame) -> DataFrame:
    """Every landed customer row with a person id, with its geolocation key."""
    rows = bronze_customers.select(*CUSTOMERS.names, "ingest_time").where(
        F.col("customer_unique_id").isNotNull())
    keyed = silver.with_geolocation_key(rows, "customer_zip_code_prefix",
                                        silver.zip_lookup(geolocations))
    return keyed.select(*CUSTOMERS.names, "ingest_time", "geolocation_sk")


def seller_changes(bronze_sellers: DataFrame, geolocations: DataFrame) -> DataFrame:
    """Every landed seller row with a seller id, with its geolocation key."""
    rows = bronze_sellers.select(*SELLERS.names, "ingest_time").where(
        F.col("seller_id").isNotNull())
    keyed = silver.with_geolocation_key(rows, "seller_zip_code_prefix",
                                        silver.zip_lookup(geolocations))
    return keyed.select(*SELLERS.names, "ingest_time", "geolocation_sk")


def customer_history(changes: DataFrame) -> DataFrame:
    """Type 2 history per person, in landing order; same-time rows resolve to
    the greatest customer id, then zip, city and state."""
    return scd2_history(changes, "customer_unique_id", "ingest_time", CUSTOMER_TRACKED,
                        ["customer_id", "customer_zip_code_prefix", "customer_city",
                         "customer_state"])


def seller_history(changes: DataFrame) -> DataFrame:
    """Type 2 history per seller, in landing order; same-time rows resolve to
    the greatest zip, city and state."""
    return scd2_history(changes, "seller_id", "ingest_time", SELLER_TRACKED,
                        ["seller_zip_code_prefix", "seller_city", "seller_state"])


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Total paid (NULL values skipped) and number of payment rows per order."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(20,2)").alias("total_payment_value"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def order_item_fact(items: DataFrame, orders: DataFrame, payments: DataFrame,
                    products: DataFrame, customers: DataFrame,
                    customer_dim: DataFrame, seller_dim: DataFrame) -> DataFrame:
    """The order item fact: one row per silver item (repeats kept) whose
    order, product, seller version and customer versions resolve.

    Each side is narrowed before the two meet by order: orders swap their
    customer id for the open versions of the persons behind it, and items their
    seller id for the seller's version. So no join moves keys of another one,
    also when the dimensions are too large to broadcast.
    """
    paid = payments_per_order(payments).select("order_id", "total_payment_value")
    # Silver customers hold one row per (person, customer id), so no distinct
    # (and no extra shuffle) is needed before resolving versions.
    person_versions = (
        customers.select("customer_id", "customer_unique_id")
        .join(current_versions(customer_dim).select(
            "customer_unique_id",
            version_key(F.col("customer_unique_id"), F.col(START_AT)).alias("customer_sk")),
            "customer_unique_id")
        .select("customer_id", "customer_sk")
    )
    seller_versions = current_versions(seller_dim).select(
        "seller_id", version_key(F.col("seller_id"), F.col(START_AT)).alias("seller_sk"))
    bought = (
        orders.select("order_id", "customer_id", "order_purchase_timestamp")
        .join(person_versions, "customer_id").drop("customer_id")
    )
    sold = (
        items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                     "freight_value")
        .join(seller_versions, "seller_id").drop("seller_id")
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    fact = sold.join(bought, "order_id").join(paid, "order_id", "left")
    return fact.select(
        "customer_sk", "seller_sk", "order_id", "product_id", "price", "freight_value",
        F.coalesce(F.col("total_payment_value"), F.lit(0).cast("decimal(20,2)"))
        .cast("decimal(20,2)").alias("total_payment_value"),
        "order_purchase_timestamp", "order_item_id",
    )


def earliest(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` fact rows first by purchase time (NULLs first), then every
    other column ascending, numbered 1..n. A top-k: Spark keeps only ``n``
    rows per task before merging."""
    order = [F.col("order_purchase_timestamp").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in FACT_COLUMNS if c != "order_purchase_timestamp"]
    top = fact.orderBy(*order).limit(n)
    return top.select(*FACT_COLUMNS, F.row_number().over(Window.orderBy(*order)).alias("rank"))


# --- jobs over landed feeds -----------------------------------------------

class LandedWarehouse:
    """Batch view of the warehouse over landed feed tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def bronze(self, feed):
        return landed_bronze(self.spark, self.base_dir, feed)

    def geolocations(self):
        return silver.silver_geolocations(self.bronze(GEOLOCATIONS))

    def customers(self):
        return silver.silver_customers(self.bronze(CUSTOMERS), self.geolocations())

    def sellers(self):
        return silver.silver_sellers(self.bronze(SELLERS), self.geolocations())

    def orders(self):
        return silver.silver_orders(self.bronze(ORDERS))

    def products(self):
        return silver.silver_products(self.bronze(PRODUCTS))

    def order_items(self):
        return silver.silver_order_items(self.bronze(ORDER_ITEMS))

    def payments(self):
        return silver.silver_payments(self.bronze(PAYMENTS))

    def reviews(self):
        return silver.silver_reviews(self.bronze(REVIEWS))

    def customer_dim(self):
        return customer_history(customer_changes(self.bronze(CUSTOMERS), self.geolocations()))

    def seller_dim(self):
        return seller_history(seller_changes(self.bronze(SELLERS), self.geolocations()))

    def fact(self):
        return order_item_fact(self.order_items(), self.orders(), self.payments(),
                               self.products(), self.customers(), self.customer_dim(),
                               self.seller_dim())


def _publish(spark: SparkSession, job: str, root: str | None, df_of: Callable[[], DataFrame]) -> DataFrame:
    """Replace the table ``job`` under ``root``; ``tables.published`` reads it by that path."""
    configure(spark)
    return publish(df_of(), f"{root or layer_root(spark, 'gold')}/{job}")


def dim_orders(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish cleaned orders as the gold order table, replaced on each run."""
    return _publish(spark, "dim_orders", root, lambda: LandedWarehouse(spark, base_dir).orders())


def dim_products(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish cleaned products as the gold product table, replaced on each run."""
    return _publish(spark, "dim_products", root, lambda: LandedWarehouse(spark, base_dir).products())


def dim_payments(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish cleaned payments as the gold payment table, replaced on each run."""
    return _publish(spark, "dim_payments", root, lambda: LandedWarehouse(spark, base_dir).payments())


def dim_reviews(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish cleaned reviews as the gold review table, replaced on each run."""
    return _publish(spark, "dim_reviews", root, lambda: LandedWarehouse(spark, base_dir).reviews())


def _maintained_history(spark: SparkSession, base_dir: str, name: str, folder: str) -> DataFrame:
    """Run the history hop: a stream over bronze whose batches rebuild the
    touched keys in the bucketed gold table."""
    from emporium.plans.refresh import Warehouse
    wh = Warehouse(spark, "", f"{job_folder(spark, name)}/warehouse")
    wh.register()
    wh.seed_bronze(base_dir, ["geolocations", folder])
    wh.load_silver(only=["geolocations"])
    wh.load_histories(only=[name])
    return wh.read("gold", name)


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 customer history per person from every landed customer row."""
    return _maintained_history(spark, base_dir, "dim_customers", "customers")


def dim_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 seller history from every landed seller row."""
    return _maintained_history(spark, base_dir, "dim_sellers", "sellers")


def fct_order_items(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build and write the order item fact over every landed file."""
    return _publish(spark, "fct_order_items", root, lambda: LandedWarehouse(spark, base_dir).fact())


def earliest_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten order item fact rows with the earliest purchase time, taken
    from the fact's plan: each task keeps its ten first rows before merging."""
    configure(spark)
    return earliest(LandedWarehouse(spark, base_dir).fact())


def limit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any 50 rows of the order item fact (a preview)."""
    configure(spark)
    return LandedWarehouse(spark, base_dir).fact().limit(50)


def order_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments per order: total paid and number of payments."""
    return payments_per_order(LandedWarehouse(spark, base_dir).payments())


def translate_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned products with the English name of their category: the least
    trimmed translation whose trimmed, lower-cased key matches the trimmed,
    lower-cased category; NULL when there is none."""
    from emporium.plans.merged import category_translation
    from emporium.plans.entities import normalized_key
    configure(spark)
    products = LandedWarehouse(spark, base_dir).products()
    names = category_translation(spark, base_dir)
    joined = products.join(names, normalized_key(products["product_category_name"]) == names["_k"],
                           "left")
    return joined.select(*PRODUCTS.names, "product_category_name_english")
