"""Dense 1-based positions in a total order, without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned and sorted by the order, each row
gets its index within its partition, and each partition's offset is the sum
of the counts of the partitions before it: a table with one row per
partition, so its size is bounded by the partition count and broadcasting it
is safe.

Range bounds are sampled, so two executions of the same plan may split the
rows differently. The indexed rows are therefore materialised with a reliable
checkpoint (on the cluster's shared checkpoint folder) before offsets are
computed, and a lost executor recomputes nothing that could renumber.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def positions(df: DataFrame, order: Sequence[Column | str], name: str = "position",
              start: int | Column = 0) -> DataFrame:
    """``df`` with ``name`` = ``start`` + 1, 2, ... in ``order``.

    ``order`` must be a total order (ties broken by a key) for the numbering
    to be repeatable. ``start`` may be a scalar column, such as a table's
    current maximum key.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    indexed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = indexed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = indexed.join(F.broadcast(offsets), part == offsets["_part"])
    return out.select(
        *[F.col(c) for c in df.columns],
        (start_col + F.col("_offset") + local + F.lit(1)).cast("bigint").alias(name),
    )
