"""Reports that join or compare whole feeds: reviews per item, payments against
items, sellers as they were, broken links, and the dashboard cube."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.feeds import BY_NAME, REVIEWS, read_feed
from emporium.functions.keys import version_key
from emporium.operators.history import END_AT, START_AT
from emporium.operators.rows import earliest_row
from emporium.plans.entities import Entities, month_of
from emporium.plans.gold import LandedWarehouse
from emporium.plans.tables import job_folder, overwrite
from emporium.session import configure

MONEY = "decimal(20,2)"

#: (child table, its column, parent table, its column)
LINKS = (
    ("order_item_feed", "order_id", "order_feed", "order_id"),
    ("payment_feed", "order_id", "order_feed", "order_id"),
    ("review_feed", "order_id", "order_feed", "order_id"),
    ("order_item_feed", "product_id", "product_feed", "product_id"),
    ("order_item_feed", "seller_id", "seller_feed", "seller_id"),
    ("order_feed", "customer_id", "customer_feed", "customer_id"),
    ("customer_feed", "customer_zip_code_prefix", "geo_feed", "geolocation_zip_code_prefix"),
    ("seller_feed", "seller_zip_code_prefix", "geo_feed", "geolocation_zip_code_prefix"),
    ("product_feed", "product_category_name", "category_names", "product_category_name"),
)


def fct_item_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order item and review of its order; items without a review keep one row."""
    folder = job_folder(spark, "fct_item_reviews")
    e = Entities(spark, base_dir)
    reviews = earliest_row(e.typed(REVIEWS).where("review_id is not null and order_id is not null"),
                           ["review_id", "order_id"])
    items = e.items().select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    joined = items.join(reviews.select(
        "order_id", "review_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp"), "order_id", "left")
    return overwrite(joined, f"{folder}/fct_item_reviews")


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: what its items cost, what was paid, and how the two compare."""
    configure(spark)
    e = Entities(spark, base_dir)
    unclear = lambda *amounts: F.max(reduce(lambda a, b: a | b, [F.col(a).isNull() for a in amounts]))
    zero = F.lit(0).cast("decimal(10,2)")
    items = e.items().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), unclear("price", "freight_value").alias("_unclear_items"),
        F.sum(F.coalesce("price", zero) + F.coalesce("freight_value", zero)).cast(MONEY).alias("items_total"))
    paid = e.payments().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), unclear("payment_value").alias("_unclear_paid"),
        F.sum(F.coalesce("payment_value", zero)).cast(MONEY).alias("paid_total"))
    both = items.join(paid, "order_id", "full").select(
        "order_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("items", "payments")],
        *[F.coalesce(c, F.lit(0).cast(MONEY)).alias(c) for c in ("items_total", "paid_total")],
        F.coalesce("_unclear_items", F.lit(False)).alias("_a"), F.coalesce("_unclear_paid", F.lit(False)).alias("_b")
    ).withColumn("difference", (F.col("paid_total") - F.col("items_total")).cast(MONEY))
    result = (F.when(F.col("items") == 0, "no_items").when(F.col("payments") == 0, "unpaid")
              .when(F.col("_a") | F.col("_b"), "unclear").when(F.col("difference") == 0, "matched")
              .when(F.col("difference") < 0, "underpaid").otherwise("overpaid"))
    return both.withColumn("result", result).drop("_a", "_b")


def items_with_seller_at_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchased item with the seller's address as it was at the purchase.

    A purchase before the seller's first version takes the first. Versions of a
    seller do not overlap, so an item matches one at most.
    """
    configure(spark)
    e = Entities(spark, base_dir)
    orders = e.purchased_orders().select("order_id", "order_purchase_timestamp")
    items = e.items().join(orders, "order_id")
    versions = LandedWarehouse(spark, base_dir).seller_dim()
    first = versions.groupBy("seller_id").agg(F.min(START_AT).alias("_first"))
    versions = versions.join(first, "seller_id").select(
        F.col("seller_id").alias("_seller"), version_key(F.col("seller_id"), F.col(START_AT)).alias("seller_sk"),
        "seller_city", "seller_state", F.col(START_AT).alias("seller_since"), F.col(END_AT).alias("_until"), "_first")
    bought = F.col("order_purchase_timestamp")
    valid = (((bought >= F.col("seller_since")) | (F.col("seller_since") == F.col("_first")))
             & (F.col("_until").isNull() | (bought < F.col("_until"))))
    return items.join(versions, (F.col("seller_id") == F.col("_seller")) & valid, "left").select(
        "order_id", "order_item_id", "order_purchase_timestamp", "seller_id", "seller_sk", "seller_city",
        "seller_state", "seller_since", "price", "freight_value")


def link_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per link between feeds: rows without a key or without a parent, and parents without rows.

    Keys are counted before they meet, so a key of many rows is one row in the join.
    """
    configure(spark)
    feed = lambda name: read_feed(spark, base_dir, BY_NAME[name])
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    audits = []
    for child, column, parent, key in LINKS:
        rows = feed(child).groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        known = feed(parent).select(F.col(key).alias("key")).where("key is not null").distinct().withColumn("known", F.lit(1))
        orphan = F.col("known").isNull() & F.col("key").isNotNull()
        audits.append(rows.join(known, "key", "full").agg(
            total(F.col("n"), "rows"), total(F.when(F.col("key").isNull(), F.col("n")), "null_keys"),
            total(F.when(orphan, F.col("n")), "orphan_rows"), F.count_if(orphan).alias("missing_keys"),
            F.count_if(F.col("n").isNull()).alias("unused_parents"),
        ).select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                 F.lit(parent).alias("parent_table"), "*"))
    return reduce(DataFrame.unionByName, audits)


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, items and revenue by month, customer state and category, with every subtotal."""
    configure(spark)
    e = Entities(spark, base_dir)
    orders = e.purchased_orders().select(
        "order_id", "customer_id", month_of("order_purchase_timestamp").alias("month")).join(
        e.customer_states(), "customer_id", "left")
    items = e.items().join(orders, "order_id").join(
        e.product_categories().select("product_id", "category_english"), "product_id", "left")
    # One row per order and combination first, so that distinct orders are counted from small groups.
    dims = ["month", "customer_state", "category_english"]
    per_order = items.groupBy(*dims, "order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"))
    return per_order.cube(*dims).agg(
        *[(F.grouping(d) == 1).alias(f"all_{name}") for d, name in zip(dims, ("months", "states", "categories"))],
        F.count_distinct("order_id").alias("orders"), F.sum("n").alias("items"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("revenue"))
