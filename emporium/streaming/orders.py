"""Event-time processing of the order feed as it lands.

Each landing time is one micro-batch. The watermark of a batch is the
greatest purchase time seen in earlier batches minus a delay (none for the
first batch), so it only moves forward.

The functions here compute the streams' final results from the whole landed
feed in one plan: the per-batch watermark is a running maximum over the
distinct landing times (one row per landing, so the unpartitioned window is
over landings, not rows), joined back to the rows by landing time.
:mod:`emporium.streaming.incremental` runs the same rules micro-batch by
micro-batch over file streams. ``hourly_order_counts_stream`` is the plain
Structured Streaming plan (``withWatermark``, ``dropDuplicates``, windowed
count), whose late-row rule is Spark's own (by window end).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.rows import pick_row

PURCHASE = "order_purchase_timestamp"


def batch_watermarks(rows: DataFrame, time_col: str, delay_days: int) -> DataFrame:
    """Per landing time: the watermark in force for that micro-batch, from
    every row seen in earlier batches that has an event time."""
    per_batch = rows.groupBy("ingest_time").agg(F.max(time_col).alias("_batch_max"))
    earlier = Window.orderBy("ingest_time").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "ingest_time",
        (F.max("_batch_max").over(earlier) - F.expr(f"INTERVAL {delay_days} DAYS")).alias("_wm"))


def hourly_order_counts(orders: DataFrame, delay_days: int = 2) -> DataFrame:
    """Final result of counting orders per purchase hour as batches land.

    A row counts when it has an order id and purchase time not older than its
    batch's watermark and no earlier-counted row had the same order id.
    ``orders`` is the typed feed with ``ingest_time``."""
    marks = batch_watermarks(orders, PURCHASE, delay_days)
    rows = orders.where(F.col("order_id").isNotNull() & F.col(PURCHASE).isNotNull())
    on_time = rows.join(marks, "ingest_time").where(
        F.col("_wm").isNull() | (F.col(PURCHASE) >= F.col("_wm")))
    first = pick_row(on_time.select("order_id", "ingest_time", PURCHASE), ["order_id"],
                     ["ingest_time"])
    counts = first.groupBy(F.window(PURCHASE, "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "orders")


def hourly_order_counts_stream(orders: DataFrame, delay: str = "2 days") -> DataFrame:
    """Streaming plan: first copy of each order id, counted per purchase hour,
    each window emitted (append mode) once the watermark passes its end."""
    rows = orders.where(F.col("order_id").isNotNull() & F.col(PURCHASE).isNotNull())
    first = rows.withWatermark(PURCHASE, delay).dropDuplicates(["order_id"])
    counts = first.groupBy(F.window(PURCHASE, "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "orders")


def dedup_within_watermark(orders: DataFrame, columns: list[str], delay_days: int = 7,
                           marks: DataFrame | None = None,
                           prior: DataFrame | None = None) -> DataFrame:
    """Final result of dropping repeated orders that arrive within the
    watermark of an emitted copy.

    Within one batch the least row per order id is the candidate (a partial
    aggregate). Whether a later copy is emitted depends on which earlier
    copies were, so each order id's candidates (at most one per landing) are
    folded in batch order with a higher-order ``aggregate`` expression; the
    fold runs in the JVM and keeps the greatest emitted purchase time.

    ``marks`` (landing time -> watermark) and ``prior`` (order_id ->
    last_emitted from earlier batches) let an incremental run continue from
    its state."""
    if marks is None:
        marks = batch_watermarks(orders, PURCHASE, delay_days)
    rows = orders.where(F.col("order_id").isNotNull() & F.col(PURCHASE).isNotNull())
    candidates = pick_row(rows.select(*columns), ["order_id", "ingest_time"], [])
    others = [c for c in columns if c not in ("order_id", "ingest_time")]
    item = F.struct(F.col("ingest_time").alias("t"), F.col("_wm").alias("wm"),
                    *[F.col(c).alias(f"v_{i}") for i, c in enumerate(others)])
    per_key = candidates.join(marks, "ingest_time").groupBy("order_id").agg(
        F.sort_array(F.collect_list(item)).alias("c"))
    if prior is not None:
        # Orders are grouped by id already, so the state is sent to them and not through the driver.
        per_key = per_key.join(prior.select("order_id", "last_emitted").hint("merge"), "order_id", "left")
        start = F.col("last_emitted").cast("timestamp")
    else:
        start = F.lit(None).cast("timestamp")
    item_type = per_key.schema["c"].dataType
    ts_field = f"v_{others.index(PURCHASE)}"

    def step(acc, x):
        suppressed = acc["last"].isNotNull() & x["wm"].isNotNull() & (acc["last"] >= x["wm"])
        emitted = F.struct(F.greatest(acc["last"], x[ts_field]).alias("last"),
                           F.concat(acc["out"], F.array(x)).alias("out"))
        return F.when(suppressed, acc).otherwise(emitted)

    init = F.struct(start.alias("last"),
                    F.array().cast(item_type).alias("out"))
    emitted = per_key.select("order_id", F.explode(F.aggregate("c", init, step)["out"]).alias("e"))
    value_of = {c: F.col(f"e.v_{i}").alias(c) for i, c in enumerate(others)}
    value_of["order_id"] = F.col("order_id")
    value_of["ingest_time"] = F.col("e.t").alias("ingest_time")
    return emitted.select(*[value_of[c] for c in columns])
