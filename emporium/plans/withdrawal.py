"""Taking faulty deliveries back out of a loaded warehouse.

The warehouse keeps what it loaded in bronze tables and builds the cleaned and
star tables from them. Withdrawn files are logged for good, their rows leave
bronze, and the tables that held them are built again, so rows that a withdrawn row
had kept out return and histories close their gaps. Each table is published in versions: a
reader sees the old one or the new one, and the two can be compared afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.feeds import CATEGORY_NAMES, CSV_FEEDS, CUSTOMERS, GEOLOCATIONS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS, SELLERS
from emporium.plans import gold, silver
from emporium.plans.tables import job_folder, publish, published, published_at, read_if_written
from emporium.sources.landed import landed_bronze

FILE = "_source_file"
FEEDS = tuple(feed for feed in CSV_FEEDS if feed is not CATEGORY_NAMES)
TABLES = ("silver_geolocations", "silver_customers", "silver_sellers", "silver_orders", "silver_products", "silver_order_items",
          "silver_payments", "silver_reviews", "dim_customers", "dim_sellers", "fct_order_items")
# The feeds whose rows each table is built from, directly or by way of other tables.
SOURCES = {
    "silver_geolocations": (GEOLOCATIONS,), "zip_codes": (GEOLOCATIONS,),
    "silver_customers": (CUSTOMERS, GEOLOCATIONS), "dim_customers": (CUSTOMERS, GEOLOCATIONS),
    "silver_sellers": (SELLERS, GEOLOCATIONS), "dim_sellers": (SELLERS, GEOLOCATIONS),
    "silver_orders": (ORDERS,), "silver_products": (PRODUCTS,), "silver_order_items": (ORDER_ITEMS,),
    "silver_payments": (PAYMENTS,), "silver_reviews": (REVIEWS,),
    "fct_order_items": (ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, CUSTOMERS, SELLERS, GEOLOCATIONS),
}


def row_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows ``before`` and ``after`` have, and how many only one of them has.

    Rows match when all columns are equal, NULL equalling NULL, and repeats match one to one.
    They are matched by 128 bits of hashes over all columns, so that no whole row is shuffled.
    If both are the same files, the rows are only counted."""
    if before.sameSemantics(after):
        rows, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
        return before.agg(rows.alias("rows_before"), none.alias("rows_removed"), none.alias("rows_added"),
                          rows.alias("rows_after")).select(F.lit(name).alias("table_name"), "*")
    # A hash passes over NULLs, so the places of the NULLs are hashed too.
    values = [*[F.col(c).isNull() for c in before.columns], *[F.col(c) for c in before.columns]]
    row = [F.xxhash64(*values).alias("_row"), F.xxhash64(F.lit(1), *values).alias("_row_again")]
    both = before.select(*row, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select(*row, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    counts = both.groupBy("_row", "_row_again").agg(F.sum("_before").alias("b"), F.sum("_after").alias("a"))
    total = lambda value, label: F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(label)
    return counts.agg(
        total(F.col("b"), "rows_before"), total(F.greatest(F.col("b") - F.col("a"), F.lit(0)), "rows_removed"),
        total(F.greatest(F.col("a") - F.col("b"), F.lit(0)), "rows_added"), total(F.col("a"), "rows_after"),
    ).select(F.lit(name).alias("table_name"), "*")


class DeliveredWarehouse:
    """Bronze, cleaned and star tables under ``root``, from which deliveries can be withdrawn."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return published(self.spark, f"{self.root}/{name}")

    def _withdrawn(self) -> DataFrame:
        """The names of the withdrawn files: few beside the rows that they are joined to."""
        log = read_if_written(self.spark, f"{self.root}/withdrawn")
        return F.broadcast(self.spark.createDataFrame([], f"{FILE} string") if log is None else log)

    def load(self, base_dir: str) -> None:
        """Take in the landed files that are neither loaded nor withdrawn, and bring all tables up to date."""
        for feed in FEEDS:
            path = f"{self.root}/bronze_{feed.folder}"
            new = landed_bronze(self.spark, base_dir, feed).join(self._withdrawn(), FILE, "left_anti")
            if published_at(self.spark, path):
                loaded = published(self.spark, path)
                new = new.join(F.broadcast(loaded.select(FILE).distinct()), FILE, "left_anti")
                if new.isEmpty():
                    continue
                new = loaded.unionByName(new)
            publish(new, path)
        self._build()

    def withdraw(self, files: DataFrame) -> None:
        """Take the rows of ``files`` (_source_file) out of every table, and never load these files again.

        After a stop halfway, the same call finishes the work."""
        files.select(FILE).distinct().join(self._withdrawn(), FILE, "left_anti").write.mode("append").parquet(f"{self.root}/withdrawn")
        gone = self._withdrawn()
        for feed in FEEDS:
            rows = self.table(f"bronze_{feed.folder}")
            if not rows.join(gone, FILE, "left_semi").isEmpty():
                publish(rows.join(gone, FILE, "left_anti").select(*rows.columns), f"{self.root}/bronze_{feed.folder}")
        self._build()

    def _build(self) -> None:
        """Publish the cleaned and star tables that were not built from the present bronze tables."""
        at = {feed: published_at(self.spark, f"{self.root}/bronze_{feed.folder}") for feed in FEEDS}
        present = {name: " ".join(at[feed] for feed in feeds) for name, feeds in SOURCES.items()}
        last = published_at(self.spark, f"{self.root}/built_versions")
        built = dict(self.spark.read.parquet(last).collect()) if last else {}  # one row per table
        if built == present:
            return
        bronze = {feed: self.spark.read.parquet(path) for feed, path in at.items()}
        put = lambda name, rows: (
            self.table(name) if built.get(name) == present[name] else publish(rows, f"{self.root}/{name}"))
        points = put("silver_geolocations", silver.silver_geolocations(bronze[GEOLOCATIONS]))
        # An area has many points, and four tables look its zip code up.
        zips = put("zip_codes", points.select(silver.GEO_ZIP).distinct())
        customers = put("silver_customers", silver.silver_customers(bronze[CUSTOMERS], zips))
        put("silver_sellers", silver.silver_sellers(bronze[SELLERS], zips))
        orders = put("silver_orders", silver.silver_orders(bronze[ORDERS]))
        products = put("silver_products", silver.silver_products(bronze[PRODUCTS]))
        items = put("silver_order_items", silver.silver_order_items(bronze[ORDER_ITEMS]))
        payments = put("silver_payments", silver.silver_payments(bronze[PAYMENTS]))
        put("silver_reviews", silver.silver_reviews(bronze[REVIEWS]))
        persons = put("dim_customers", gold.customer_history(gold.customer_changes(bronze[CUSTOMERS], zips)))
        sellers = put("dim_sellers", gold.seller_history(gold.seller_changes(bronze[SELLERS], zips)))
        put("fct_order_items", gold.order_item_fact(items, orders, payments, products, customers, persons, sellers))
        versions = self.spark.createDataFrame([*present.items()], "table_name string, bronze_versions string")
        publish(versions.coalesce(1), f"{self.root}/built_versions")


def withdraw_deliveries(spark: SparkSession, base_dir: str, landed_from: str = "2018-03-01",
                        landed_before: str = "2018-04-01") -> DataFrame:
    """Load everything, withdraw the files that landed in the given days (UTC), and report each table's changes."""
    warehouse = DeliveredWarehouse(spark, f"{job_folder(spark, 'withdraw_deliveries')}/warehouse")
    warehouse.load(base_dir)
    before = {name: warehouse.table(name) for name in TABLES}
    landed = reduce(DataFrame.unionAll, [warehouse.table(f"bronze_{f.folder}").select(FILE, "ingest_time") for f in FEEDS])
    faulty = landed.where((F.col("ingest_time") >= F.lit(landed_from).cast("timestamp"))
                          & (F.col("ingest_time") < F.lit(landed_before).cast("timestamp")))
    warehouse.withdraw(faulty.select(FILE).distinct())
    return reduce(DataFrame.unionAll, [row_changes(name, before[name], warehouse.table(name)) for name in TABLES])
