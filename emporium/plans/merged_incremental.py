"""Merged dimensions maintained delivery by delivery.

A stream over the landed rows hands each micro-batch (one or more landings) to a
:class:`MergedDimension`, which merges it into the table in one plan, as if its
landings had been merged one at a time:

- :class:`MergedDimension` updates keys that are present with their last landing
  and inserts new ones, numbered after the current maximum in (first landing,
  key) order. Rows that lack a part of their key match nothing, so each landing
  inserts them;
- :class:`VersionedDimension` keeps day-grained type 2 versions: a landing that
  differs from a key's current version closes it and opens the next;
- :class:`FirstLanded` keeps each key's earliest landed row, in whatever order
  deliveries are loaded.

A table is stored in folders by a hash bucket of the key, and a batch rewrites
only the buckets its keys fall in (dynamic partition overwrite), staging the new
bucket contents under the batch id first so the table is never overwritten from a
plan that reads it. The current maximum key is kept per batch in a small state
table. A batch that comes again, even half-written, leaves the same rows and keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.sequence import positions
from emporium.plans.merged import RUN, first_and_last, run_sources
from emporium.plans.tables import read_if_written

BATCH = "_batch"
BATCH_BUCKET = "_bucket"


def merge_landings(target: DataFrame | None, rows: DataFrame, keys: list[str],
                   columns: list[str], update_cols: list[str], sk: str,
                   order: list[Column] | None = None,
                   start: Column | int | None = None,
                   unmatched: DataFrame | None = None) -> DataFrame:
    """``target`` after merging every landing in ``rows`` (typed rows with
    ``ingest_time``, non-NULL keys) in landing order. New keys start after
    ``start`` (default: the target's maximum key). ``unmatched`` rows match no
    key and are always inserted."""
    insert_cols = [c for c in columns if c not in keys]
    state = first_and_last(run_sources(rows, keys), keys, insert_cols, update_cols)
    fresh = state.select(
        "_first_run",
        *[F.col(c) if c in keys else
          (F.col(f"u_{c}") if c in update_cols else F.col(f"i_{c}")).alias(c) for c in columns])
    kept = None
    if start is None:
        start = 0 if target is None else \
            target.select(F.coalesce(F.max(sk), F.lit(0)).cast("bigint")).scalar()
    if target is not None:
        updates = state.select(*keys, *[F.col(f"u_{c}").alias(f"_n_{c}") for c in update_cols],
                               F.lit(True).alias("_hit"))
        joined = target.join(updates, keys, "left")
        kept = joined.select(sk, *[
            F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
            if c in update_cols else F.col(c) for c in columns])
        fresh = fresh.join(target.select(*keys), keys, "left_anti")
    if unmatched is not None:
        fresh = fresh.unionByName(run_sources(unmatched, keys).select(F.col(RUN).alias("_first_run"), *columns))
    numbered = positions(fresh, [F.col("_first_run"), *(order or [F.col(k) for k in keys])],
                         sk, start)
    inserted = numbered.select(sk, *columns)
    return inserted if kept is None else kept.unionByName(inserted)


def merge_versions(target: DataFrame | None, rows: DataFrame, key: str, columns: list[str],
                   compare: list[str], sk: str, start: Column | int) -> DataFrame:
    """``target`` (``sk``, ``columns``, opened, closed) after merging every landing in ``rows``.

    A landing whose ``compare`` columns equal its key's latest version does nothing. Any
    other closes that version at its landing time and opens a new one. The window holds a
    key's open version and its landings in ``rows``, never its closed versions.
    """
    landings = run_sources(rows, [key]).select(
        F.lit(None).cast("bigint").alias(sk), *columns, F.col(RUN).alias("opened"))
    if target is not None:
        landings = landings.unionByName(target.where("closed IS NULL").drop("closed"))
    by_key = Window.partitionBy(key).orderBy("opened")
    same = F.lag("opened").over(by_key).isNotNull()
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_key))
    versions = landings.withColumn("_same", same).where(F.col(sk).isNotNull() | ~F.col("_same")).withColumn(
        "closed", F.lead("opened").over(by_key)).drop("_same")
    opened = positions(versions.where(F.col(sk).isNull()).drop(sk), ["opened", key], sk, start)
    merged = opened.select(sk, *columns, "opened", "closed")
    if target is None:
        return merged
    return merged.unionByName(versions.where(F.col(sk).isNotNull())).unionByName(target.where("closed IS NOT NULL"))


class MergedDimension:
    """A dimension table kept current by merging each micro-batch of landings.

    ``optional`` names a key column that may be NULL: such rows match nothing."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], columns: list[str],
                 update_cols: list[str], sk: str | None, buckets: int = 64, optional: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys, self.columns, self.update_cols, self.sk = keys, columns, update_cols, sk
        self.buckets, self.optional = buckets, optional
        self.placed_by = [k for k in keys if k != optional]
        self.table_path = f"{self.root}/table"
        self.max_path = f"{self.root}/state/max_key"

    def merged(self, target: DataFrame | None, rows: DataFrame, start: int) -> DataFrame:
        """The touched part of the table, ``target``, after merging ``rows``."""
        if self.optional is None:
            return merge_landings(target, rows, self.keys, self.columns, self.update_cols, self.sk, start=start)
        named = F.col(self.optional).isNotNull()
        order = [column for k in self.keys for column in ([~named] if k == self.optional else []) + [F.col(k)]]
        return merge_landings(target, rows.where(named), self.keys, self.columns, self.update_cols, self.sk, order,
                              start, rows.where(~named))

    def shown(self, table: DataFrame) -> DataFrame:
        """The table as its readers see it."""
        return table.select(self.sk, *self.columns)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.placed_by]), F.lit(self.buckets)).cast("int")

    def _hit(self, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` fall in: at most ``buckets`` small integers."""
        return [r[0] for r in rows.select(self._bucket().alias("b")).distinct().collect()]

    def near(self, rows: DataFrame) -> DataFrame:
        """The table's rows in the buckets that the keys of ``rows`` fall in; other buckets aren't read."""
        table = read_if_written(self.spark, self.table_path)
        if table is None:
            nothing = self.spark.createDataFrame([], self.landed).select(*self.columns, RUN)
            return self.merged(None, nothing, 0)
        return table.where(F.col(BATCH_BUCKET).isin(self._hit(rows))).drop(BATCH_BUCKET)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.landed = batch.schema
        rows = batch.select(*self.columns, RUN)
        for k in self.placed_by:
            rows = rows.where(F.col(k).isNotNull())
        rows = rows.persist()
        hit = self._hit(rows)
        if hit:
            maxima = read_if_written(self.spark, self.max_path)
            # The greatest key is recorded once staging is whole. A batch that comes
            # again after that publishes the same rows, so no key changes.
            if maxima is None or maxima.where(F.col(BATCH) == batch_id).isEmpty():
                self._stage(rows, hit, maxima, batch_id)
            self._publish(batch_id)
        rows.unpersist()

    def staged(self, batch_id: int) -> str:
        return f"{self.root}/staging/{batch_id}"

    def _publish(self, batch_id: int) -> None:
        # Each bucket is written by one task, as one file.
        (self.spark.read.parquet(self.staged(batch_id)).repartition(BATCH_BUCKET).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_BUCKET)
         .parquet(self.table_path))

    def _stage(self, rows: DataFrame, hit: list[int], maxima: DataFrame | None, batch_id: int) -> None:
        """Stage the touched buckets, merged, then record the greatest key given so far."""
        start = 0
        if maxima is not None:
            start = maxima.where(F.col(BATCH) < batch_id).agg(F.max("max_key")).first()[0] or 0
        table = read_if_written(self.spark, self.table_path)
        target = None if table is None else \
            table.where(F.col(BATCH_BUCKET).isin(hit)).drop(BATCH_BUCKET)
        merged = self.merged(target, rows, start)
        merged.withColumn(BATCH_BUCKET, self._bucket()).write.mode("overwrite").parquet(self.staged(batch_id))
        top = self.sk and self.spark.read.parquet(self.staged(batch_id)).agg(F.max(self.sk)).first()[0] or 0
        latest = self.spark.createDataFrame([(batch_id, max(top, start))],
                                            f"{BATCH} bigint, max_key bigint")
        (latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.max_path))

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        self.landed = stream.schema
        (stream.writeStream.foreachBatch(self.process)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True)
         .start().awaitTermination())

    def current(self) -> DataFrame:
        """The whole table; empty before anything with a key has landed."""
        table = read_if_written(self.spark, self.table_path)
        if table is None:
            table = self.merged(None, self.spark.createDataFrame([], self.landed).select(*self.columns, RUN), 0)
        return self.shown(table)


class VersionedDimension(MergedDimension):
    """Type 2 versions of each key, a new one for every landing that changes ``compare``.

    Versions keep the landing times that opened and closed them; readers see dates."""

    def __init__(self, spark: SparkSession, root: str, key: str, columns: list[str],
                 compare: list[str], sk: str, buckets: int = 64):
        super().__init__(spark, root, [key], columns, [], sk, buckets)
        self.compare = compare

    def merged(self, target: DataFrame | None, rows: DataFrame, start: int) -> DataFrame:
        return merge_versions(target, rows, self.keys[0], self.columns, self.compare, self.sk, start)

    def shown(self, table: DataFrame) -> DataFrame:
        return table.select(self.sk, *self.columns, F.to_date("opened").alias("start_date"),
                            F.to_date("closed").alias("end_date"), F.col("closed").isNull().alias("is_current"))


class FirstLanded(MergedDimension):
    """Each key's earliest landed row, as ``first`` picks it from rows with ``columns`` and their landing time.

    ``first`` also applies the table's rules. A row that is loaded late but landed
    earlier than the one kept replaces it. The table is at ``table_path``, in buckets
    of ``key``, and its merges are staged under ``root``."""

    def __init__(self, spark: SparkSession, root: str, table_path: str, key: str, columns: list[str],
                 first: Callable[[DataFrame], DataFrame], buckets: int = 16):
        super().__init__(spark, root, [key], columns, [], None, buckets)
        self.table_path, self.first = table_path, first

    def merged(self, target: DataFrame | None, rows: DataFrame, start: int) -> DataFrame:
        return self.first(rows if target is None else rows.unionByName(target))
