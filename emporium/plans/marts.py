"""Analytics marts over the landed feeds.

Each job takes (spark, base_dir) and returns a DataFrame. Aggregations run as
partial + final hash aggregates; joins are equi-joins on the entity key, and
per-order item totals are aggregated before they meet the order rows, so no
join multiplies rows that are later summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.geo import haversine_km
from emporium.operators.sequence import positions
from emporium.plans.entities import Entities, delivery_columns, month_of
from emporium.session import configure, ensure_checkpoint_dir


def _money_sum(col) -> F.Column:
    """Sum of a money column as DECIMAL(20,2); 0.00 when every value is NULL."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")


def _ents(spark: SparkSession, base_dir: str) -> Entities:
    configure(spark)
    return Entities(spark, base_dir)


def _order_item_value(items: DataFrame) -> DataFrame:
    """price + freight per order, NULL parts as 0."""
    value = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    return items.groupBy("order_id").agg(F.sum(value).alias("_item_value"))


def monthly_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly item revenue and freight per English product category."""
    e = _ents(spark, base_dir)
    orders = e.purchased_orders().select("order_id", month_of("order_purchase_timestamp").alias("month"))
    items = e.items().join(orders, "order_id").join(
        e.product_categories().select("product_id", "category_english"), "product_id", "left")
    return items.groupBy("month", "category_english").agg(
        F.count(F.lit(1)).alias("items"),
        _money_sum("price").alias("revenue"),
        _money_sum("freight_value").alias("freight"),
    )


def daily_orders_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and item value per purchase day and customer state."""
    e = _ents(spark, base_dir)
    orders = (
        e.purchased_orders().select("order_id", "customer_id", "order_purchase_timestamp")
        .join(_order_item_value(e.items()), "order_id", "left")
        .join(e.customer_states(), "customer_id", "left")
    )
    return orders.groupBy(
        F.to_date("order_purchase_timestamp").alias("purchase_date"), "customer_state"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        _money_sum("_item_value").alias("item_value"),
    )


def seller_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller: items, orders, revenue, mean review score and late share."""
    e = _ents(spark, base_dir)
    items = e.items().where(F.col("seller_id").isNotNull())
    totals = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
    )
    seller_orders = items.select("seller_id", "order_id").distinct()
    per_order_reviews = e.review_pairs().groupBy("order_id").agg(
        F.sum("review_score").alias("_score_sum"), F.count(F.lit(1)).alias("_reviews"))
    orders = e.current_orders().select("order_id", *delivery_columns())
    per_seller = seller_orders.join(per_order_reviews, "order_id", "left") \
        .join(orders, "order_id", "left") \
        .groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_score_sum").alias("_score_sum"),
            F.sum("_reviews").alias("_reviews"),
            F.count_if(F.col("delivered")).alias("_delivered"),
            F.count_if(F.col("delivered") & F.col("late")).alias("_late"),
        )
    out = totals.join(per_seller, "seller_id")
    return out.select(
        "seller_id", "items", "orders", "revenue",
        F.when(F.col("_reviews") > 0, F.col("_score_sum") / F.col("_reviews")).cast("double")
        .alias("avg_review_score"),
        F.when(F.col("_delivered") > 0, F.col("_late") / F.col("_delivered")).cast("double")
        .alias("late_share"),
    )


def _delivered_by_state(e: Entities) -> DataFrame:
    orders = e.current_orders().select("order_id", "customer_id", *delivery_columns())
    return orders.where("delivered").join(e.customer_states(), "customer_id", "left")


def delivery_performance_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery time and late share of delivered orders per customer state."""
    e = _ents(spark, base_dir)
    return _delivered_by_state(e).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.max("delivery_days").alias("max_delivery_days"),
        F.count_if("late").alias("late_orders"),
    ).withColumn("late_share", (F.col("late_orders") / F.col("delivered_orders")).cast("double"))


def approx_delivery_days_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery days per state,
    from mergeable quantile sketches (relative rank error 1/10000)."""
    e = _ents(spark, base_dir)
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], 10000)
    out = _delivered_by_state(e).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q"))
    return out.select("customer_state", "delivered_orders",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def _review_categories(e: Entities) -> DataFrame:
    """Distinct (order_id, category_english) over each order's items."""
    return e.items().select("order_id", "product_id") \
        .join(e.product_categories().select("product_id", "category_english"), "product_id", "left") \
        .select("order_id", "category_english").distinct()


def review_score_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review counts, mean score and low-score share per English category."""
    e = _ents(spark, base_dir)
    reviews = e.review_pairs().select("order_id", "review_score").join(_review_categories(e), "order_id")
    return reviews.groupBy("category_english").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        (F.count_if(F.col("review_score") <= 2) / F.count(F.lit(1))).cast("double").alias("low_share"),
    )


def payment_mix_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments, orders, value and mean installments per payment type."""
    e = _ents(spark, base_dir)
    pays = e.payments().withColumn("payment_type", F.lower(F.trim("payment_type")))
    per_order = pays.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("payment_value").alias("_v"),
        F.sum("payment_installments").alias("_inst"),
        F.count("payment_installments").alias("_inst_n"))
    out = per_order.groupBy("payment_type").agg(
        F.sum("_n").alias("payments"), F.count(F.lit(1)).alias("orders"),
        F.sum("_v").cast("decimal(20,2)").alias("total_value"),
        F.sum("_inst").alias("_inst"), F.sum("_inst_n").alias("_inst_n"))
    return out.select(
        "payment_type", "payments", "orders", "total_value",
        F.when(F.col("_inst_n") > 0, F.col("_inst") / F.col("_inst_n")).cast("double")
        .alias("avg_installments"))


def top_per_group(df: DataFrame, group: str, order: list, k: int, salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows per ``group`` by ``order`` (a total order), numbered
    1..k in ``rank``.

    Two rounds, so one large group never sorts in one task: rows are first
    ranked within (group, hash bucket of the row) and cut to ``k``, leaving at
    most ``salt_buckets * k`` candidates per group for the final ranking."""
    bucket = F.pmod(F.xxhash64(*[c for c in df.columns if c != group]), F.lit(salt_buckets))
    first = Window.partitionBy(group, "_bucket").orderBy(*order)
    candidates = df.withColumn("_bucket", bucket) \
        .withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k) \
        .drop("_bucket", "_r")
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def top_sellers_by_month(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most item revenue in each month."""
    e = _ents(spark, base_dir)
    orders = e.purchased_orders().select("order_id", month_of("order_purchase_timestamp").alias("month"))
    sales = e.items().where(F.col("seller_id").isNotNull()).join(orders, "order_id") \
        .groupBy("month", "seller_id").agg(
            F.sum("price").cast("decimal(20,2)").alias("revenue"),
            F.count(F.lit(1)).alias("items"))
    ranked = top_per_group(sales, "month", [F.col("revenue").desc_nulls_last(), F.col("seller_id")], k)
    return ranked.select("month", F.col("rank").cast("int"), "seller_id", "revenue", "items")


def _person_orders(e: Entities) -> DataFrame:
    """Purchased current orders with their person."""
    return e.purchased_orders().select("order_id", "customer_id", "order_purchase_timestamp") \
        .join(e.customer_persons(), "customer_id")


def customer_summary(e: Entities) -> DataFrame:
    orders = _person_orders(e).join(_order_item_value(e.items()), "order_id", "left")
    return orders.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        _money_sum("_item_value").alias("total_spent"),
    ).withColumn("repeat", F.col("orders") >= 2)


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person: orders, first and last purchase, total spent, repeat buyer."""
    return customer_summary(_ents(spark, base_dir))


def rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per person.

    Positions come from :func:`positions` (range partitioning, no single-task
    window); n is a scalar subquery."""
    e = _ents(spark, base_dir)
    summary = customer_summary(e).select("customer_unique_id", "last_purchase", "orders",
                                         "total_spent")
    ensure_checkpoint_dir(spark)
    summary = summary.checkpoint()  # read by each ranking and the count
    n = summary.select(F.count(F.lit(1))).scalar()
    scored = summary
    for measure, score in (("last_purchase", "r_score"), ("orders", "f_score"),
                           ("total_spent", "m_score")):
        ranked = positions(scored, [F.col(measure), F.col("customer_unique_id")], "_p")
        scored = ranked.withColumn(score, F.ceil(F.lit(5) * F.col("_p") / n).cast("int")).drop("_p")
    return scored.select(
        "customer_unique_id", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("segment"))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and how many persons buy in each later month."""
    e = _ents(spark, base_dir)
    orders = _person_orders(e).select(
        "customer_unique_id",
        (F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1)
        .alias("_m"))
    active_months = orders.distinct()
    cohorts = active_months.groupBy("customer_unique_id").agg(F.min("_m").alias("_c"))
    sizes = cohorts.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = active_months.join(cohorts, "customer_unique_id") \
        .groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active"))
    out = active.join(sizes, "_c")
    cohort = F.format_string("%04d-%02d", (F.col("_c") / 12).cast("int"), F.col("_c") % 12 + 1)
    return out.select(
        cohort.alias("cohort"), F.col("months_since").cast("int"), "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"))


def seller_customer_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle distance between seller and customer zip centres per state pair."""
    e = _ents(spark, base_dir)
    centres = e.zip_centres().where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    cust = e.customer_latest().join(
        centres, F.col("customer_zip_code_prefix") == centres["zip"]).select(
        "customer_id", "customer_state", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    sell = e.seller_latest().join(
        centres, F.col("seller_zip_code_prefix") == centres["zip"]).select(
        "seller_id", "seller_state", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    items = e.items().select("order_id", "seller_id") \
        .join(e.current_orders().select("order_id", "customer_id"), "order_id") \
        .join(cust, "customer_id").join(sell, "seller_id")
    km = haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
    return items.groupBy("customer_state", "seller_state").agg(
        F.count(F.lit(1)).alias("items"), F.avg(km).alias("avg_km"), F.max(km).alias("max_km"))


def product_pairs(items: DataFrame, block: int = 64) -> DataFrame:
    """Unordered product pairs held together by at least two orders, with the
    number of such orders; ``items`` has order_id and product_id.

    Products in fewer than two orders cannot be in such a pair and are pruned
    first. An order's products are dealt into shares of about ``block``, and
    each share is paired with the order's products on its own, so that a large
    order's pairs are made, and counted for the first time, in many tasks."""
    baskets = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_o")).where("_o >= 2")
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    shared = kept.join(sizes, "order_id").withColumn("_shares", F.ceil(F.col("_n") / block).cast("int"))
    left = shared.select("order_id", F.col("product_id").alias("product_a"),
                         F.pmod(F.xxhash64("product_id"), F.col("_shares")).cast("int").alias("_share"))
    right = shared.select("order_id", F.col("product_id").alias("product_b"),
                          F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)).alias("_share"))
    return left.join(right, ["order_id", "_share"]).where("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where("orders >= 2")


def basket_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs bought together in at least two orders, with support =
    orders / orders holding at least one item."""
    e = _ents(spark, base_dir)
    items = e.items()
    total = items.select(F.count_distinct("order_id")).scalar()
    return product_pairs(items).select(
        "product_a", "product_b", "orders", (F.col("orders") / total).cast("double").alias("support"))


# The funnel as SQL over a temporary view of current order rows; Catalyst
# plans it exactly as the DataFrame form.
ORDER_STATUS_FUNNEL_SQL = """
SELECT month, status, orders,
       CAST(orders / SUM(orders) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM (
  SELECT date_format(order_purchase_timestamp, 'yyyy-MM') AS month,
         order_status AS status,
         COUNT(*) AS orders
  FROM {view}
  WHERE order_purchase_timestamp IS NOT NULL
  GROUP BY 1, 2
)
"""


def order_status_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per purchase month and current status, with the month share."""
    e = _ents(spark, base_dir)
    view = "emporium_current_orders"
    e.current_orders().createOrReplaceTempView(view)
    return spark.sql(ORDER_STATUS_FUNNEL_SQL.format(view=view))


def geolocation_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reference point per zip text: point count, mean position, most common city."""
    e = _ents(spark, base_dir)
    geo = e.geolocations().where(F.col("geolocation_zip_code_prefix").isNotNull())
    return geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        F.mode(F.lower(F.trim("geolocation_city")), True).alias("city"),
    )


def approx_distinct_customers_by_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct persons per customer state and month (HyperLogLog++)."""
    e = _ents(spark, base_dir)
    latest = e.customer_latest().select("customer_id", "customer_unique_id", "customer_state")
    orders = e.purchased_orders().select("customer_id", month_of("order_purchase_timestamp").alias("month"))
    return orders.join(latest, "customer_id", "left").groupBy("month", "customer_state").agg(
        F.approx_count_distinct("customer_unique_id", 0.01).alias("persons"))


def approx_heavy_hitter_products(spark: SparkSession, base_dir: str, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all items.

    Per-product counts are combined on the map side, so the shuffle carries
    one row per product per task however skewed the items are; the counts
    are therefore exact, which meets any approximation bound."""
    e = _ents(spark, base_dir)
    items = e.items().where(F.col("product_id").isNotNull())
    n = items.select(F.count(F.lit(1))).scalar()
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("items"))
    return counts.where(F.col("items") >= F.lit(support) * n).select(
        "product_id", "items", (F.col("items") / n).cast("double").alias("share"))
