"""Writing and reading the warehouse's tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import configure, run_folder, shared_root


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table as written."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``; None if the path is absent or no data file was written yet.

    Any other error is raised: storage that fails to answer is not an empty table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A stream's table without files has no condition of its own, only this message.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or "Unable to infer schema" in str(error):
            return None
        raise


def job_folder(spark: SparkSession, job: str) -> str:
    """Configure the session and give one job run its own folder."""
    configure(spark)
    return run_folder(spark, job)


def published_at(spark: SparkSession, path: str) -> str | None:
    """The folder of the table that is current at ``path``; None if none was published there."""
    log = read_if_written(spark, f"{path}/log")
    last = None if log is None else log.agg(F.max(F.struct("number", "version"))).first()[0]
    return None if last is None else f"{path}/versions/{last.version}"


def published(spark: SparkSession, path: str) -> DataFrame:
    """The table that is current at ``path``."""
    return spark.read.parquet(published_at(spark, path))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the new table.

    Every version is written to a folder of its own, and a small log names the
    current one. Its entry is added once the version is whole. So a reader sees
    the old table or the new one, never a part, and can finish reading the old one.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}/versions/{version}")
    log = read_if_written(spark, f"{path}/log")
    number = 1 + (0 if log is None else log.agg(F.max("number")).first()[0])
    spark.createDataFrame([(number, version)], "number bigint, version string").coalesce(1).write.mode("append").parquet(f"{path}/log")
    return spark.read.parquet(f"{path}/versions/{version}")


def layer_root(spark: SparkSession, layer: str) -> str:
    """Where a layer's tables are published unless a job is told otherwise: the same folder in every run."""
    return f"{shared_root(spark)}/emporium-{layer}"
