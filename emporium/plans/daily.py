"""Reports that follow orders and revenue through time.

Both reports say how a figure stood on each of many dates. No order is repeated
for every date: it gives one change where it starts to count and one where it
stops. The changes are summed per date, and running sums over the dates, of
which there are few, give the figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.feeds import ORDER_ITEMS, ORDERS
from emporium.operators.rows import latest_row
from emporium.plans.entities import Entities, month_of
from emporium.session import configure

# The end of orders with these states is unknown, so they count as under way on no day.
CLOSED_EARLY = ("canceled", "unavailable")


def order_backlog(orders: DataFrame, today: Column) -> DataFrame:
    """Per day up to ``today`` and stage: orders under way, and those of them that are overdue.

    ``orders`` holds one row per order, its status in lower case. An order is under way from its
    purchase date until the day before its delivery. Days and stages without orders give no row.
    """
    status, delivered = F.coalesce("order_status", F.lit("")), F.to_date("order_delivered_customer_date")
    counted = orders.where(~status.isin(*CLOSED_EARLY) & ~((status == "delivered") & delivered.isNull()))
    after = F.date_add(today, 1)
    by = lambda column: F.coalesce(F.to_date(column), after)
    dates = counted.select(
        F.to_date("order_purchase_timestamp").alias("bought"), by("order_approved_at").alias("approved"),
        by("order_delivered_carrier_date").alias("shipped"), F.least(delivered, after).alias("done"),
        F.date_add(F.to_date("order_estimated_delivery_date"), 1).alias("late"))
    stage = lambda name, start, end: F.struct(F.lit(name).alias("stage"), start.alias("start"), end.alias("end"))
    bought, approved, shipped, done = (F.col(c) for c in ("bought", "approved", "shipped", "done"))
    spans = dates.select("late", F.inline(F.array(
        stage("purchased", bought, F.least(approved, shipped, done)),
        stage("approved", F.greatest(bought, approved), F.least(shipped, done)),
        stage("shipped", F.greatest(bought, shipped), done)))).where("start < end")
    overdue_from = F.when(F.col("late") < F.col("end"), F.greatest("start", "late"))
    change = lambda day, orders, overdue: F.struct(
        day.alias("day"), F.lit(orders).alias("orders"), F.lit(overdue).alias("overdue"))
    late = overdue_from.isNotNull().cast("int")
    changes = spans.select("stage", F.inline(F.array(
        change(F.col("start"), 1, 0), change(overdue_from, 0, 1), change(F.col("end"), -1, -late)))).where(
        "day is not null").groupBy("stage", "day").agg(F.sum("orders").alias("orders"), F.sum("overdue").alias("overdue"))
    days = Window.partitionBy("stage").orderBy("day")
    levels = changes.select("stage", "day", F.lead("day").over(days).alias("next"),
                            F.sum("orders").over(days).alias("orders"), F.sum("overdue").over(days).alias("overdue"))
    return levels.where("orders > 0").select(
        F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "stage", "orders", "overdue")


def daily_order_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders under way and overdue per day and stage, until the day on which the last order file landed."""
    configure(spark)
    entities = Entities(spark, base_dir)
    today = entities.typed(ORDERS).select(F.to_date(F.max("ingest_time"))).scalar()
    return order_backlog(entities.purchased_orders(), today)


def next_month(time: Column) -> Column:
    """The first day of the month after ``time``, which is the first month start that comes later."""
    return F.add_months(F.trunc(time, "MM"), 1)


def restated_revenue(items: DataFrame, order_rows: DataFrame, last: Column) -> DataFrame:
    """Each closed month's items and revenue as they were known at every later month start up to ``last``.

    ``items`` holds one row per item, the first that landed, so an item never changes once known.
    ``order_rows`` holds all landed order rows: the latest known one gives the month of purchase,
    so an order may move between months, or lose its month.
    """
    known = items.groupBy("order_id", next_month(F.col("ingest_time")).alias("known")).agg(
        F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    versions = latest_row(order_rows.withColumn("since", next_month(F.col("ingest_time"))), ["order_id", "since"])
    until = F.lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    versions = versions.select("order_id", "since", until.alias("until"), F.to_date(F.trunc(
        "order_purchase_timestamp", "MM")).alias("first_day")).where("first_day is not null")
    # One order has at most one row per month on either side of this join.
    spans = known.join(versions, "order_id").withColumn(
        "start", F.greatest("known", "since", F.add_months("first_day", 1))).where(
        (F.col("start") <= last) & (F.col("until").isNull() | (F.col("start") < F.col("until"))))
    change = lambda day, sign: F.struct(day.alias("as_of"), (sign * F.col("items")).alias("items"),
                                        (sign * F.col("revenue")).cast("decimal(20,2)").alias("revenue"))
    changes = spans.select("first_day", F.inline(F.array(change(F.col("start"), 1), change(F.col("until"), -1)))).where(
        "as_of is not null").groupBy("first_day", "as_of").agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    dates = changes.select("first_day").distinct().select("first_day", F.explode(F.sequence(
        F.add_months("first_day", 1), last, F.expr("interval 1 month"))).alias("as_of"))
    so_far = Window.partitionBy("first_day").orderBy("as_of")
    total = lambda column: F.coalesce(F.sum(column).over(so_far), F.lit(0))
    figures = dates.join(changes, ["first_day", "as_of"], "left").select(
        "first_day", "as_of", total("items").cast("bigint").alias("items"), total("revenue").cast("decimal(20,2)").alias("revenue"))
    before = F.lag("revenue").over(so_far)
    return figures.select(month_of("first_day").alias("month"), "as_of", "items", "revenue", F.coalesce(
        F.col("revenue") - before, F.lit(0)).cast("decimal(20,2)").alias("change"))


def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's revenue changed after it had closed, as late and corrected rows landed."""
    configure(spark)
    entities = Entities(spark, base_dir)
    orders, items = entities.typed(ORDERS), entities.typed(ORDER_ITEMS)
    landed = orders.select("ingest_time").unionAll(items.select("ingest_time"))
    last = landed.select(next_month(F.max("ingest_time"))).scalar()
    return restated_revenue(entities.items(), orders.where("order_id is not null"), last)
