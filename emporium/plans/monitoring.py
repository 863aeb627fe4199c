"""Load monitoring and data quality jobs over the landed feeds: NULL profiles,
row counts, quarantine and alerts, late arrival, contact flattening and the
unit conversion helper."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.feeds import (
    BY_NAME, CONTACT_PAGES, CSV_FEEDS, CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS, read_feed,
    read_table,
)
from emporium.functions.geo import miles_to_km as to_km
from emporium.functions.typed import typed_feed_with_file
from emporium.operators import quality
from emporium.operators.rows import latest_row
from emporium.plans.gold import LandedWarehouse
from emporium.plans.tables import job_folder, overwrite
from emporium.session import configure
from emporium.sources.contacts import flatten_contacts


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column: the table's rows and that column's NULLs,
    computed in one aggregate pass and unpivoted. An empty table gives 0."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)]))
    return agg.select(F.col("_rows"), stacked.alias("_c")).select(
        F.lit(table_name).alias("table_name"), F.col("_c.column_name"),
        F.col("_rows").alias("rows"), F.col("_c.null_count"))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count of each top-level column of every landed feed, before typing."""
    configure(spark)
    names = [f.name for f in CSV_FEEDS] + [CONTACT_PAGES]
    parts = [null_counts(read_table(spark, base_dir, n), n) for n in names]
    return reduce(DataFrame.unionByName, parts)


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each cleaned silver table."""
    configure(spark)
    w = LandedWarehouse(spark, base_dir)
    tables = {
        "silver_geolocations": w.geolocations(), "silver_customers": w.customers(),
        "silver_sellers": w.sellers(), "silver_orders": w.orders(),
        "silver_products": w.products(), "silver_order_items": w.order_items(),
        "silver_payments": w.payments(), "silver_reviews": w.reviews(),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _rule_feeds(spark: SparkSession, base_dir: str):
    for name, rules in quality.FEED_RULES.items():
        feed = BY_NAME[name]
        yield feed, rules, read_feed(spark, base_dir, feed)


def quarantine_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split each ruled feed by its not-NULL rules and return the quarantine."""
    return split_feeds(spark, base_dir, job_folder(spark, "quarantine_rows"))


def split_feeds(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Write each ruled feed's kept rows to ``folder``/silver/<feed>, and all rows that fail
    a not-NULL rule to ``folder``/quarantine with the failed rules; return the latter.
    A second run replaces both."""
    parts = []
    for feed, rules, raw in _rule_feeds(spark, base_dir):
        kept, flagged = quality.split_quarantine(raw, rules, feed.names)
        overwrite(kept, f"{folder}/silver/{feed.name}")
        parts.append(flagged.select(F.lit(feed.name).alias("feed"), "*"))
    return overwrite(reduce(DataFrame.unionByName, parts), f"{folder}/quarantine")


def quarantine_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed load (landed file): invalid share and whether it exceeds 10%."""
    configure(spark)
    parts = [quality.load_alerts(raw, rules).select(F.lit(feed.name).alias("feed"), "*")
             for feed, rules, raw in _rule_feeds(spark, base_dir)]
    return reduce(DataFrame.unionByName, parts)


def late_rows_by_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and landing day: rows, rows with a known event time, rows
    landed more than a day after their event, and the greatest lateness."""
    configure(spark)

    def typed(feed):
        return typed_feed_with_file(read_feed(spark, base_dir, feed), feed)

    orders = typed(ORDERS)
    current = latest_row(orders.where(F.col("order_id").isNotNull())
                         .drop("src_file").withColumnRenamed("landed_at", "ingest_time"),
                         ["order_id"])
    order_times = current.select("order_id", F.col("order_purchase_timestamp").alias("_purchase"),
                                 F.col("order_approved_at").alias("_approved"))
    customer_times = current.where(F.col("customer_id").isNotNull()).groupBy("customer_id") \
        .agg(F.min("order_purchase_timestamp").alias("_event"))

    events = [
        ("order_feed", orders.select("landed_at", F.col("order_purchase_timestamp").alias("_event"))),
        ("order_item_feed", typed(ORDER_ITEMS).join(order_times, "order_id", "left")
         .select("landed_at", F.col("_purchase").alias("_event"))),
        ("payment_feed", typed(PAYMENTS).join(order_times, "order_id", "left")
         .select("landed_at", F.col("_approved").alias("_event"))),
        ("review_feed", typed(REVIEWS).select("landed_at", F.col("review_answer_timestamp").alias("_event"))),
        ("customer_feed", typed(CUSTOMERS).join(customer_times, "customer_id", "left")
         .select("landed_at", "_event")),
    ]
    lateness = (F.unix_micros("landed_at") - F.unix_micros("_event")) / F.lit(3_600_000_000)
    parts = []
    for name, df in events:
        parts.append(df.groupBy(F.to_date("landed_at").alias("landing_date")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("_event").alias("rows_with_event"),
            F.count_if(lateness > 24).alias("late_rows"),
            F.max(lateness).cast("double").alias("max_lateness_hours"),
        ).select(F.lit(name).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, parts)


def miles_to_km(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line quantities taken as miles, converted to kilometres."""
    configure(spark)
    line = read_table(spark, base_dir, "lineitem")
    return line.select("l_orderkey", "l_linenumber", to_km(F.col("l_quantity")).alias("distance_km"))
