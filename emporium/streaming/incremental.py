"""Incremental forms of the order streams, run as Structured Streaming ``foreachBatch`` processors over
landing-folder file streams.

A micro-batch may hold several landings; inside it, each landing is still
its own event-time step: its watermark is the greatest purchase time of
earlier landings (carried over from earlier batches through a state table)
minus the delay. State lives in tables partitioned by batch id, and every
read of state skips the current batch's partition, so a batch replayed after
a failure recomputes and replaces exactly its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.rows import pick_row
from emporium.streaming.orders import PURCHASE, dedup_within_watermark
from emporium.plans.tables import read_if_written

BATCH = "_batch"


def _write_partition(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    table = read_if_written(spark, path)
    return None if table is None else table.where(F.col(BATCH) < batch_id).drop(BATCH)


class _LandingSteps:
    """Shared state: the greatest purchase time seen per batch."""

    def __init__(self, spark: SparkSession, root: str, delay_days: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay_days = delay_days
        self.max_path = f"{self.root}/state/max_purchase"

    def carried_max(self, batch_id: int):
        earlier = _earlier(self.spark, self.max_path, batch_id)
        if earlier is None:
            return None
        # One row per earlier batch: a bounded aggregate to one value.
        return earlier.agg(F.max("max_purchase")).first()[0]

    def landing_marks(self, batch: DataFrame, carried) -> DataFrame:
        """Per landing in the batch: its watermark."""
        per = batch.groupBy("ingest_time").agg(F.max(PURCHASE).alias("_m"))
        earlier = Window.orderBy("ingest_time").rowsBetween(Window.unboundedPreceding, -1)
        running = F.max("_m").over(earlier)
        if carried is not None:
            running = F.greatest(running, F.lit(carried))
        return per.select("ingest_time",
                          (running - F.expr(f"INTERVAL {self.delay_days} DAYS")).alias("_wm"))

    def save_max(self, batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch.agg(F.max(PURCHASE).alias("max_purchase")), batch_id,
                         self.max_path)


class HourlyOrderCounter(_LandingSteps):
    """Orders per purchase hour: a row counts when it has an order id and a
    purchase time not older than its landing's watermark, and no earlier
    counted row had the same order id."""

    def __init__(self, spark: SparkSession, root: str, delay_days: int = 2):
        super().__init__(spark, root, delay_days)
        self.counted_path = f"{self.root}/state/counted"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("order_id", PURCHASE, "ingest_time").persist()
        marks = self.landing_marks(batch, self.carried_max(batch_id))
        rows = batch.where(F.col("order_id").isNotNull() & F.col(PURCHASE).isNotNull())
        on_time = rows.join(marks, "ingest_time").where(
            F.col("_wm").isNull() | (F.col(PURCHASE) >= F.col("_wm"))).drop("_wm")
        first = pick_row(on_time, ["order_id"], ["ingest_time"])
        counted = _earlier(self.spark, self.counted_path, batch_id)
        if counted is not None:
            first = first.join(counted.select("order_id"), "order_id", "left_anti")
        _write_partition(first, batch_id, self.counted_path)
        self.save_max(batch, batch_id)
        batch.unpersist()

    def run(self, orders: DataFrame, checkpoint: str) -> None:
        """Drain the stream of typed order rows (with ingest_time) and stop."""
        (orders.writeStream.foreachBatch(self.process)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True)
         .start().awaitTermination())

    def windows(self) -> DataFrame:
        counted = self.spark.read.parquet(self.counted_path)
        counts = counted.groupBy(F.window(PURCHASE, "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("orders"))
        return counts.select(F.col("w.start").alias("window_start"),
                             F.col("w.end").alias("window_end"), "orders")


class WatermarkDeduplicator(_LandingSteps):
    """Drops a repeated order row while an emitted copy's purchase time is not
    older than the landing's watermark. State keeps, per order id, the latest
    emitted purchase time, and forgets ids whose time has fallen behind the
    watermark, since those can never suppress a row again: state stays
    bounded by the orders within the delay."""

    def __init__(self, spark: SparkSession, root: str, columns: list[str], delay_days: int = 7):
        super().__init__(spark, root, delay_days)
        self.columns = columns
        self.emitted_path = f"{self.root}/emitted"
        self.state_path = f"{self.root}/state/last_emitted"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*self.columns).persist()
        carried = self.carried_max(batch_id)
        marks = self.landing_marks(batch, carried)
        state = self._state(batch_id)
        emitted = dedup_within_watermark(batch, self.columns, self.delay_days,
                                         marks=marks, prior=state)
        _write_partition(emitted, batch_id, self.emitted_path)
        self.save_max(batch, batch_id)
        latest = batch.agg(F.max(PURCHASE)).first()[0]
        top = max([v for v in (carried, latest) if v is not None], default=None)
        # Read back what was written, so that the batch isn't worked through twice.
        written = read_if_written(self.spark, self.emitted_path)
        emitted = emitted.limit(0) if written is None else written.where(F.col(BATCH) == batch_id)
        last = emitted.groupBy("order_id").agg(F.max(PURCHASE).alias("last_emitted"))
        if state is not None:
            last = state.unionByName(last).groupBy("order_id").agg(
                F.max("last_emitted").alias("last_emitted"))
        if top is not None:
            keep_from = F.lit(top) - F.expr(f"INTERVAL {self.delay_days} DAYS")
            last = last.where(F.col("last_emitted") >= keep_from)
        _write_partition(last, batch_id, self.state_path)
        batch.unpersist()

    def _state(self, batch_id: int) -> DataFrame | None:
        table = read_if_written(self.spark, self.state_path)
        if table is None:
            return None
        previous = table.where(F.col(BATCH) < batch_id).agg(F.max(BATCH)).first()[0]
        if previous is None:
            return None
        return table.where(F.col(BATCH) == previous).drop(BATCH)

    def run(self, orders: DataFrame, checkpoint: str) -> None:
        (orders.writeStream.foreachBatch(self.process)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True)
         .start().awaitTermination())

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.emitted_path).select(*self.columns)
