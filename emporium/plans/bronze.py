"""Bronze: incremental loads of landed CSV files into typed bronze tables.

A load is a Structured Streaming query over the feed's landing folder with
``trigger(availableNow=True)``: it takes every file landed since the last
run, writes bronze rows through the Parquet file sink and stops. The
checkpoint records which files were taken in and the sink's commit log
records which batches were written, so an interrupted run resumes without
losing or repeating a file, and a run with no new files adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from emporium.feeds import CSV_FEEDS, LANDED_AT, SOURCE_FILE, Feed
from emporium.functions.typed import bronze_columns, to_bronze
from emporium.plans.tables import read_if_written
from emporium.sources import landing


def load_bronze(spark: SparkSession, landing_root: str, feed: Feed, table_path: str,
                checkpoint: str, max_files_per_trigger: int | None = None) -> int:
    """Drain the feed's landing folder into the bronze table at ``table_path``;
    return the number of records taken in."""
    records = landing.stream_landing(spark, landing_root, feed, max_files_per_trigger)
    return _append(to_bronze(records, feed), table_path, checkpoint)


def load_unquoted(spark: SparkSession, landing_root: str, feed: Feed, table_path: str,
                  checkpoint: str, max_files_per_trigger: int | None = None) -> int:
    """As :func:`load_bronze`, for files of an exporter that quotes nothing: fields
    that a record has beyond the header are kept in ``_rescued_data``."""
    records = landing.stream_unquoted(spark, landing_root, feed, max_files_per_trigger)
    return _append(to_bronze(records, feed, F.col(landing.SURPLUS)), table_path, checkpoint)


def _append(rows: DataFrame, table_path: str, checkpoint: str) -> int:
    query = (
        rows.writeStream
        .format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sum(p["numInputRows"] for p in query.recentProgress)


def read_bronze(spark: SparkSession, table_path: str) -> DataFrame:
    """A bronze table as committed by the file sink (uncommitted files are ignored)."""
    return spark.read.parquet(table_path)


def load_bronze_batches(spark: SparkSession, landing_root: str, feed: Feed, table_path: str,
                        checkpoint: str, max_files_per_trigger: int) -> None:
    """As :func:`load_bronze`, but each micro-batch is written under its own
    ``_batch`` partition, replacing that partition if the batch is replayed,
    so the files taken in per batch stay visible."""
    records = landing.stream_landing(spark, landing_root, feed, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch").format("parquet").save(table_path))

    query = (
        to_bronze(records, feed).writeStream
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_summary(bronze_batches: DataFrame) -> DataFrame:
    """Per micro-batch: files, rows and the first and last landing time."""
    return bronze_batches.groupBy(F.col("_batch").cast("bigint").alias("batch_no")).agg(
        F.count_distinct("_source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.min("ingest_time").alias("first_landed"),
        F.max("ingest_time").alias("last_landed"),
    )


def file_audit(bronze: DataFrame, feed_name: str) -> DataFrame:
    """Per source file of a bronze table: rows, rows with rescued text, landing time."""
    return bronze.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_rescued_data").alias("rescued"),
        F.min("ingest_time").alias("ingest_time"),
    ).select(F.lit(feed_name).alias("feed"), "_source_file", "rows", "rescued", "ingest_time")


def landing_inventory(spark: SparkSession, landing_root: str,
                      feeds: tuple[Feed, ...] = CSV_FEEDS) -> DataFrame:
    """Every landed file of every feed: path, landing time, records and bytes.

    File metadata comes from a listing; record counts from one parse of the
    files grouped by file. Both sides are keyed by path."""
    parts = []
    for feed in feeds:
        files = landing.landing_files(spark, landing_root, feed)
        counts = landing.read_landing(spark, landing_root, feed).groupBy(
            F.col("src_file").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            files.join(counts, "path", "left").select(
                F.lit(feed.name).alias("feed"), "path", "landed_at",
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "bytes"))
    return reduce(DataFrame.unionByName, parts)


META = ["_rescued_data", "_source_file", "ingest_time"]


def to_bronze_evolving(records: DataFrame, feed: Feed) -> DataFrame:
    """Bronze rows with the columns that headers added, as text, after the feed's own."""
    known = [*feed.names, landing.SURPLUS, SOURCE_FILE, LANDED_AT]
    own = bronze_columns(feed, F.col(landing.SURPLUS))
    width = len(feed.names)
    return records.select(*own[:width], *[F.col(f"`{c}`") for c in records.columns if c not in known], *own[width:])


def schema_log(table_path: str) -> str:
    """Where the columns that headers added to a table are kept, beside the table."""
    return f"{table_path.rstrip('/')}_columns"


def added_columns(spark: SparkSession, table_path: str) -> list[str]:
    """The columns that files added to the feed's own so far, by name."""
    log = read_if_written(spark, schema_log(table_path))
    return [] if log is None else sorted(r[0] for r in log.select("name").distinct().collect())


def load_evolving(spark: SparkSession, landing_root: str, feed: Feed, table_path: str,
                  checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """As :func:`load_bronze`, for a feed whose files add, drop or reorder columns.

    Columns bind by each file's own header. Each micro-batch is one partition of
    the table, replaced if the batch is replayed. Columns that a header adds are
    logged before the batch is written, so the table's schema is known from run to
    run; :func:`read_evolving` shows columns that older rows lack as NULL."""
    records = landing.stream_any_header(spark, landing_root, feed, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = to_bronze_evolving(landing.bind_by_header(batch, feed), feed)
        known = {*feed.names, *META, *added_columns(spark, table_path)}
        new = [(c, batch_id) for c in rows.columns if c not in known]
        if new:
            spark.createDataFrame(new, "name string, first_batch bigint").coalesce(1).write.mode("append").parquet(
                schema_log(table_path))
        rows.write.mode("overwrite").parquet(f"{table_path}/_batch={batch_id}")

    (records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_evolving(spark: SparkSession, table_path: str, feed: Feed) -> DataFrame:
    """The widened bronze table: feed columns, added columns, then metadata.

    The schema comes from the feed and the log of added columns, not from the table's files."""
    own = spark.createDataFrame([], feed.ddl(feed.bronze_typed)).schema.fields
    added = [StructField(c, StringType()) for c in added_columns(spark, table_path)]
    meta = [StructField("_rescued_data", StringType()), StructField("_source_file", StringType()),
            StructField("ingest_time", TimestampType())]
    return spark.read.schema(StructType([*own, *added, *meta])).parquet(table_path).drop("_batch")
