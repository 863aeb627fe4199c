"""Physical layout jobs: partitioned tables and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.gold import LandedWarehouse
from emporium.plans.tables import job_folder


def write_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``df`` with one folder per value of ``column`` (NULL gets its own
    folder) and read it back with the written schema, so partition values are
    not re-typed by inference.

    Rows are gathered by value so that each folder gets few files, but adaptive
    execution may split a value that holds much of the table."""
    (df.hint("rebalance", F.col(column)).write.mode("overwrite").partitionBy(column).parquet(path))
    schema = df.select(*[c for c in df.columns if c != column], column).schema
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)


def partition_counts(table: DataFrame, column: str) -> DataFrame:
    return table.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned customers written partitioned by state; rows per partition."""
    folder = job_folder(spark, "partitioned_write")
    written = write_partitioned(LandedWarehouse(spark, base_dir).customers(),
                                f"{folder}/silver_customers", "customer_state")
    return partition_counts(written, "customer_state")


def compact(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Rewrite the table at ``source_path`` into fewer, larger files at a new
    location, leaving the source readable until the copy is complete.

    The rebalance hint lets adaptive execution size partitions to its
    advisory size; coalescing to the input's file count guarantees the copy
    never has more files than the source."""
    source = spark.read.parquet(source_path)
    files = max(1, len(source.inputFiles()))
    source.hint("rebalance").coalesce(files).write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)
