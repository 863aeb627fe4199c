"""Type 2 history (slowly changing dimension) from an ordered change feed.

Changes of one key apply in sequence order, whatever order they arrive in. A
version opens at a key's first change and at every change whose tracked
columns differ NULL-safely from the previous change's. ``__START_AT`` is the
opening change's sequence value, ``__END_AT`` the next version's start (NULL
for the open version). Other columns take the version's last change.

Plan: one partial aggregate collapses changes sharing (key, sequence) before
any shuffle of full rows; one hash partitioning by key then serves the
change-marking window, the per-version aggregate and the ``lead`` window, so
the whole history costs two shuffles. Rows per key after the first aggregate
are bounded by the key's distinct sequence values (its landings), not by its
row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.rows import pick_row

START_AT = "__START_AT"
END_AT = "__END_AT"


def _same(columns: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def scd2_history(changes: DataFrame, key: str, sequence: str,
                 tracked: Sequence[str], tiebreak: Sequence[str]) -> DataFrame:
    """Validity intervals from a change feed.

    ``changes`` holds the key, the sequence column and every value column.
    Of several changes of a key with the same sequence value only the greatest
    by ``tiebreak`` (then the remaining columns), NULLs least, counts. The
    result has ``changes``' columns plus ``__START_AT`` and ``__END_AT``;
    ``sequence`` holds the version's last change's value.
    """
    columns = changes.columns
    one_per_tick = pick_row(changes, [key, sequence], tiebreak, greatest=True)

    by_key = Window.partitionBy(key).orderBy(sequence)
    prev = one_per_tick.select(
        "*", *[F.lag(c).over(by_key).alias(f"_prev_{c}") for c in tracked],
        F.row_number().over(by_key).alias("_n"),
    )
    opens = (F.col("_n") == 1) | ~_same(tracked, "_prev_")
    marked = prev.withColumn(
        START_AT,
        F.max(F.when(opens, F.col(sequence))).over(
            by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).select(*columns, START_AT)

    others = [c for c in columns if c != key]
    versions = marked.groupBy(key, START_AT).agg(
        F.max(F.struct(F.col(sequence).alias("_seq"),
                       *[F.col(c).alias(f"v_{c}") for c in others])).alias("_last"))
    by_start = Window.partitionBy(key).orderBy(START_AT)
    return versions.select(
        *[F.col(key) if c == key else F.col(f"_last.v_{c}").alias(c) for c in columns],
        F.col(START_AT),
        F.lead(START_AT).over(by_start).alias(END_AT),
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions only."""
    return history.where(F.col(END_AT).isNull())
