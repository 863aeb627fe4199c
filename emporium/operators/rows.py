"""Pick one row per key by an ordering, as a partial aggregation.

``min``/``max`` over a struct compares field by field with NULL least, so the
least (or greatest) row per key is one grouped aggregate. Unlike a
``row_number`` window, the aggregate combines rows on the map side before the
shuffle, so a key holding a large share of the rows never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_row(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (),
             greatest: bool = False) -> DataFrame:
    """One row per ``keys``: the least (or greatest) by the ``order`` columns,
    then by every other non-key column in column order, NULLs least.

    Rows that tie on every compared column are identical, so the survivor is
    well defined. Output columns keep ``df``'s order.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"v{i}") for i, c in enumerate(values)]
    pick = (F.max if greatest else F.min)(F.struct(*fields)).alias("_pick")
    picked = df.groupBy(*keys).agg(pick)
    value_of = {c: F.col(f"_pick.v{i}").alias(c) for i, c in enumerate(values)}
    return picked.select(*[F.col(c) if c in keys else value_of[c] for c in df.columns])


def earliest_row(df: DataFrame, keys: Sequence[str], time_col: str = "ingest_time") -> DataFrame:
    """Per key, the earliest row by ``time_col``; ties keep the least row."""
    return pick_row(df, keys, [time_col])


def latest_row(df: DataFrame, keys: Sequence[str], time_col: str = "ingest_time") -> DataFrame:
    """Per key, the latest row by ``time_col``; ties keep the greatest row."""
    return pick_row(df, keys, [time_col], greatest=True)


def greatest_row(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the greatest row comparing columns in order, NULLs least."""
    return pick_row(df, keys, greatest=True)
