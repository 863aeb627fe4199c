"""A key of its own for every row, for tables whose ids may be null or repeat."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import run_folder

ROW = "_row"
ROWS_PER_FILE = 1 << 40


def _by_place(docs: DataFrame) -> DataFrame | None:
    """``docs`` keyed by each row's file and place in it; None if its rows aren't those of files, one for one."""
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    except AnalysisException:
        return None
    # One row per file, so that this window stays small.
    files = placed.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
    keyed = placed.join(files, "_file").withColumn(ROW, F.col("_number") * ROWS_PER_FILE + F.col("_at"))
    repeated = keyed.groupBy(ROW).count().where("count > 1")
    return keyed.select(*docs.columns, ROW) if repeated.isEmpty() else None


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with _row, a bigint that no two rows share, in place of any column of that name.

    A key stays with its row however often the result is read or a task is tried
    again. Rows read from files are named by their place there. Any other rows are
    written with their keys first.
    """
    docs = docs.drop(ROW)
    keyed = _by_place(docs)
    if keyed is None:
        at = run_folder(docs.sparkSession, "row-keys")
        docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(at)
        keyed = docs.sparkSession.read.parquet(at)
    return keyed
