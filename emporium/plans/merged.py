"""Merged tables rebuilt from every landed row in one plan, for backfills.

:mod:`emporium.plans.merged_dimensions` and :mod:`emporium.plans.merged_items` keep
the same tables current delivery by delivery. The state after the last merge also
has a closed form that Spark computes in one plan over all runs:

- a key's row is inserted by its first run and takes the updated columns from
  its last run (upserts never delete, and matched rows are overwritten);
- surrogate keys follow (first run, key), because each run numbers its new
  keys from the current maximum in key order;
- day-grained type 2 versions open at a key's first run and at every run
  whose city or state differs from the key's previous run.

:mod:`emporium.operators.merge` holds the one-run merges these equal; the
tests replay small feeds run by run through them and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.feeds import (
    CATEGORY_NAMES, CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS,
)
from emporium.operators.rows import pick_row
from emporium.operators.sequence import positions
from emporium.plans import silver
from emporium.plans.entities import normalized_key
from emporium.plans.gold import LandedWarehouse
from emporium.plans.tables import job_folder, overwrite
from emporium.sources.landed import landed_typed

RUN = "ingest_time"


def run_sources(typed: DataFrame, keys: list[str]) -> DataFrame:
    """Each run's merge source: one row per key per landing time, the
    greatest row in column order when they differ."""
    return pick_row(typed, [*keys, RUN], [], greatest=True)


def first_and_last(sources: DataFrame, keys: list[str], insert_cols: list[str],
                   update_cols: list[str]) -> DataFrame:
    """Per key: the first run's time and insert columns, and the last run's
    update columns, in one aggregate."""
    first = F.min(F.struct(F.col(RUN).alias("_r"), *[F.col(c).alias(f"i_{c}") for c in insert_cols]))
    last = F.max(F.struct(F.col(RUN).alias("_r"), *[F.col(c).alias(f"u_{c}") for c in update_cols]))
    agg = sources.groupBy(*keys).agg(first.alias("_first"), last.alias("_last"))
    return agg.select(
        *keys, F.col("_first._r").alias("_first_run"),
        *[F.col(f"_first.i_{c}").alias(f"i_{c}") for c in insert_cols],
        *[F.col(f"_last.u_{c}").alias(f"u_{c}") for c in update_cols])


def merged_upsert_state(typed: DataFrame, keys: list[str], columns: list[str],
                        update_cols: list[str], sk: str,
                        order: list[Column] | None = None) -> DataFrame:
    """Final table of per-run upserts on ``keys`` updating ``update_cols``."""
    insert_cols = [c for c in columns if c not in keys]
    state = first_and_last(run_sources(typed, keys), keys, insert_cols, update_cols)
    rows = state.select(
        "_first_run",
        *[F.col(c) if c in keys else
          (F.col(f"u_{c}") if c in update_cols else F.col(f"i_{c}")).alias(c) for c in columns])
    numbered = positions(rows, [F.col("_first_run"), *(order or [F.col(k) for k in keys])], sk)
    return numbered.select(sk, *columns)


def _typed(spark: SparkSession, base_dir: str, feed, key: str) -> DataFrame:
    return landed_typed(spark, base_dir, feed).where(F.col(key).isNotNull())


def _write(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    return overwrite(df, f"{job_folder(spark, job)}/{job}")


def category_translation(spark: SparkSession, base_dir: str) -> DataFrame:
    """English name per trimmed, lower-cased category key (the least if several)."""
    names = landed_typed(spark, base_dir, CATEGORY_NAMES)
    return names.groupBy(normalized_key(F.col("product_category_name")).alias("_k")).agg(
        F.min(F.trim("product_category_name_english")).alias("product_category_name_english"))


def merged_dim_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment dimension merged per landing on (order_id, payment_sequential).

    A NULL sequence never matches, so such a row is inserted by every run in
    which it lands."""
    job_folder(spark, "merged_dim_payments")
    cols = PAYMENTS.names
    keys = ["order_id", "payment_sequential"]
    updates = ["payment_type", "payment_installments", "payment_value"]
    sources = run_sources(_typed(spark, base_dir, PAYMENTS, "order_id"), keys)
    keyed = first_and_last(sources.where(F.col("payment_sequential").isNotNull()), keys, updates,
                           updates).select(
        "_first_run", *keys, *[F.col(f"u_{c}").alias(c) for c in updates])
    unkeyed = sources.where(F.col("payment_sequential").isNull()).select(
        F.col(RUN).alias("_first_run"), *cols)
    rows = keyed.unionByName(unkeyed)
    order = [F.col("_first_run"), F.col("order_id"), F.col("payment_sequential").isNull(),
             F.col("payment_sequential")]
    numbered = positions(rows, order, "payment_sk")
    return _write(spark, "merged_dim_payments", numbered.select("payment_sk", *cols))


def merged_silver_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller table created by the first landing and upserted on seller_id by
    each later one: every seller's last landed row."""
    job_folder(spark, "merged_silver_sellers")
    w = LandedWarehouse(spark, base_dir)
    rows = _typed(spark, base_dir, SELLERS, "seller_id")
    last = pick_row(run_sources(rows, ["seller_id"]), ["seller_id"], [RUN], greatest=True)
    keyed = silver.with_geolocation_key(last, "seller_zip_code_prefix",
                                        silver.zip_lookup(w.geolocations()))
    return _write(spark, "merged_silver_sellers",
                  keyed.select(*SELLERS.names, "geolocation_sk", RUN))


def day_grained_history(typed: DataFrame, key: str, columns: list[str], compare: list[str],
                        lookup: DataFrame, zip_col: str, sk: str, keep_run: bool = False) -> DataFrame:
    """Final table of per-run day-grained type 2 merges tracking ``compare``."""
    sources = run_sources(typed, [key]).select(*columns, RUN)
    by_key = Window.partitionBy(key).orderBy(RUN)
    prev = sources.select("*", *[F.lag(c).over(by_key).alias(f"_p_{c}") for c in compare],
                          F.row_number().over(by_key).alias("_n"))
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    opens = prev.where((F.col("_n") == 1) | ~same)
    versions = opens.select(
        *columns, RUN,
        F.to_date(RUN).alias("start_date"),
        F.to_date(F.lead(RUN).over(by_key)).alias("end_date"))
    keyed = silver.with_geolocation_key(versions, zip_col, lookup)
    numbered = positions(keyed, [F.col(RUN), F.col(key)], sk)
    return numbered.select(sk, *columns, "geolocation_sk", "start_date", "end_date",
                           F.col("end_date").isNull().alias("is_current"),
                           *([F.col(RUN)] if keep_run else []))


def customer_versions(spark: SparkSession, base_dir: str, keep_run: bool = False) -> DataFrame:
    rows = landed_typed(spark, base_dir, CUSTOMERS).where(
        F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
    lookup = silver.zip_lookup(LandedWarehouse(spark, base_dir).geolocations())
    return day_grained_history(rows, "customer_id", CUSTOMERS.names,
                               ["customer_city", "customer_state"], lookup,
                               "customer_zip_code_prefix", "customer_sk", keep_run)


def seller_versions(spark: SparkSession, base_dir: str, keep_run: bool = False) -> DataFrame:
    rows = landed_typed(spark, base_dir, SELLERS).where(F.col("seller_id").isNotNull())
    lookup = silver.zip_lookup(LandedWarehouse(spark, base_dir).geolocations())
    return day_grained_history(rows, "seller_id", SELLERS.names, ["seller_city", "seller_state"],
                               lookup, "seller_zip_code_prefix", "seller_sk", keep_run)


def merged_dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-grained type 2 customer dimension on customer_id tracking city and state."""
    job_folder(spark, "merged_dim_customers")
    return _write(spark, "merged_dim_customers", customer_versions(spark, base_dir))


def merged_dim_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-grained type 2 seller dimension on seller_id tracking city and state."""
    job_folder(spark, "merged_dim_sellers")
    return _write(spark, "merged_dim_sellers", seller_versions(spark, base_dir))


def _first_landing(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(RUN).alias(name))


def _as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, value: str,
           pair: list[str]) -> DataFrame:
    """Per pair, ``value`` of the latest version of ``key`` opened at or before ``at``."""
    v = versions.select(F.col(key).alias("_vk"), F.col(RUN).alias("_vrun"), F.col(value).alias("_v"))
    hits = rows.select(*pair, key, at).join(v, (F.col(key) == F.col("_vk")) & (F.col("_vrun") <= F.col(at)))
    return hits.groupBy(*pair).agg(F.max_by("_v", "_vrun").alias(value))


def merged_fct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order item fact kept current by a merge at every landing time of any
    feed, computed in closed form.

    An item's greatest-so-far row changes only when a copy of it lands. For
    each such state the first landing time at which its order, product,
    order's customer, seller and a payment have all landed is when it
    resolves; the item is inserted at its first resolving state, with the
    keys current then, and its price and freight come from its last
    resolving state. Item keys follow (insert time, order_sk, order_item_id).
    """
    job_folder(spark, "merged_fct_items")
    pair = ["order_id", "order_item_id"]
    items = landed_typed(spark, base_dir, ORDER_ITEMS).where(
        F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
    per_landing = pick_row(items, [*pair, RUN], [], greatest=True)
    by_pair = Window.partitionBy(*pair).orderBy(RUN)
    value_cols = ["product_id", "seller_id", "price", "freight_value"]
    state = per_landing.select(
        *pair, RUN, F.lead(RUN).over(by_pair).alias("_next"),
        F.max(F.struct(*[F.col(c) for c in [c for c in ORDER_ITEMS.names if c not in pair]]))
        .over(by_pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_s"))
    state = state.select(*pair, RUN, "_next", *[F.col(f"_s.{c}").alias(c) for c in value_cols])

    orders = landed_typed(spark, base_dir, ORDERS).where(F.col("order_id").isNotNull())
    order_runs = run_sources(orders, ["order_id"])
    order_first = first_and_last(order_runs, ["order_id"], ["customer_id"], []).select(
        "order_id", F.col("_first_run").alias("_order_t"), F.col("i_customer_id").alias("customer_id"))
    products = landed_typed(spark, base_dir, PRODUCTS)
    customers = landed_typed(spark, base_dir, CUSTOMERS).where(F.col("customer_unique_id").isNotNull())
    sellers = landed_typed(spark, base_dir, SELLERS)
    payments = landed_typed(spark, base_dir, PAYMENTS)

    resolved = (
        state.join(order_first, "order_id", "left")
        .join(_first_landing(products, "product_id", "_product_t"), "product_id", "left")
        .join(_first_landing(customers, "customer_id", "_customer_t"), "customer_id", "left")
        .join(_first_landing(sellers, "seller_id", "_seller_t"), "seller_id", "left")
        .join(_first_landing(payments, "order_id", "_payment_t"), "order_id", "left")
    )
    needs = ["_order_t", "_product_t", "_customer_t", "_seller_t", "_payment_t"]
    all_landed = F.lit(True)
    for c in needs:
        all_landed = all_landed & F.col(c).isNotNull()
    at = F.when(all_landed, F.greatest(F.col(RUN), *[F.col(c) for c in needs]))
    resolved = resolved.withColumn("_at", at).where(
        F.col("_at").isNotNull() & (F.col("_next").isNull() | (F.col("_at") < F.col("_next"))))

    first = F.min(F.struct(F.col("_at").alias("t"), *[F.col(c) for c in
                                                        ["product_id", "seller_id", "customer_id"]]))
    last = F.max(F.struct(F.col(RUN).alias("t"), F.col("price"), F.col("freight_value")))
    per_item = resolved.groupBy(*pair).agg(first.alias("_f"), last.alias("_l")).select(
        *pair, F.col("_f.t").alias("_insert_t"), F.col("_f.product_id").alias("product_id"),
        F.col("_f.seller_id").alias("seller_id"), F.col("_f.customer_id").alias("customer_id"),
        F.col("_l.price").alias("price"), F.col("_l.freight_value").alias("freight_value"))

    order_dim = merged_upsert_state(orders, ["order_id"], ORDERS.names, [], "order_sk") \
        .select("order_id", "order_sk")
    product_dim = merged_upsert_state(products.where(F.col("product_id").isNotNull()),
                                      ["product_id"], PRODUCTS.names,
                                      [c for c in PRODUCTS.names if c != "product_id"],
                                      "product_sk").select("product_id", "product_sk")
    purchase = order_runs.select("order_id", RUN, "order_purchase_timestamp")
    keyed = (
        per_item.join(order_dim, "order_id").join(product_dim, "product_id")
        .join(_as_of(per_item, customer_versions(spark, base_dir, True), "customer_id",
                     "_insert_t", "customer_sk", pair), pair)
        .join(_as_of(per_item, seller_versions(spark, base_dir, True), "seller_id",
                     "_insert_t", "seller_sk", pair), pair)
        .join(_as_of(per_item, purchase, "order_id", "_insert_t", "order_purchase_timestamp",
                     pair), pair, "left")
    )
    numbered = positions(keyed, [F.col("_insert_t"), F.col("order_sk"), F.col("order_item_id")],
                         "item_sk")
    out = numbered.select("item_sk", "order_sk", "order_item_id", "product_sk", "customer_sk",
                          "seller_sk", "price", "freight_value", "order_purchase_timestamp")
    return _write(spark, "merged_fct_items", out)
