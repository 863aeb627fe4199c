"""Keyed merges on tables that have no row-level update: upserts, surrogate
identity keys and day-grained type 2 snapshots, each as one DataFrame plan
from (target, source) to the new target.

Merge rules: keys match with ``=``, so a NULL key never matches and its
source row is inserted. Target rows absent from the source stay; nothing is
deleted. A matched source NULL overwrites the target value. Duplicate
non-NULL source keys are an error, since a merge could not tell which row
wins. New rows get keys ``max(existing) + 1, 2, ...`` in the order given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.sequence import positions


class DuplicateSourceKey(ValueError):
    """Raised when a merge source holds one non-NULL key more than once."""


def check_unique(source: DataFrame, keys: Sequence[str]) -> None:
    non_null = source
    for k in keys:
        non_null = non_null.where(F.col(k).isNotNull())
    dup = non_null.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKey(f"merge source repeats key {dup[0].asDict()}")


def _max_key(target: DataFrame, sk: str) -> Column:
    """Current maximum surrogate key of ``target`` (0 when empty), as a scalar subquery."""
    return target.select(F.coalesce(F.max(sk), F.lit(0)).cast("bigint")).scalar()


def with_identity(rows: DataFrame, sk: str, order: Sequence[Column | str],
                  start: Column | int = 0) -> DataFrame:
    """Give ``rows`` keys ``start + 1, 2, ...`` in ``order``; ``sk`` first."""
    numbered = positions(rows, list(order), sk, start)
    return numbered.select(sk, *[c for c in rows.columns])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update: Sequence[str], sk: str | None = None,
           insert_order: Sequence[Column | str] | None = None) -> DataFrame:
    """MERGE source INTO target ON keys: matched rows take ``update`` columns
    from the source, unmatched source rows are inserted (with a new ``sk`` if
    given), other target rows stay. One full outer join on the keys."""
    check_unique(source, keys)
    columns = target.columns
    data_cols = [c for c in columns if c != sk]
    t = target.withColumn("_t", F.lit(True))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in data_cols], F.lit(True).alias("_s"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & (t[k] == s[f"_s_{k}"])
    joined = t.join(s, cond, "full_outer")
    matched = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    kept_or_updated = joined.where(F.col("_t").isNotNull()).select(
        *[(F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)) if c in update else F.col(c))
          .alias(c) for c in columns])
    inserts = joined.where(F.col("_t").isNull()).select(
        *[F.col(f"_s_{c}").alias(c) for c in data_cols])
    if sk is not None:
        inserts = with_identity(inserts, sk, insert_order or list(keys), _max_key(target, sk))
    return kept_or_updated.unionByName(inserts.select(*columns))


def scd2_merge(target: DataFrame, source: DataFrame, key: str, compare: Sequence[str],
               run_date: Column, sk: str) -> DataFrame:
    """Day-grained type 2 merge of one snapshot.

    A key without a current version gets one. A key whose current version
    differs from the source in ``compare`` (NULL-safely) has it closed
    (``end_date`` = run date, ``is_current`` false) and gets a new version in
    the same run. New versions take the source columns, ``start_date`` = run
    date, and keys ``max + 1, ...`` in key order. Nothing is deleted.
    """
    check_unique(source, [key])
    columns = target.columns
    current = target.where(F.col("is_current")).select(
        F.col(key).alias("_k"), *[F.col(c).alias(f"_c_{c}") for c in compare])
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    s = source.join(current, source[key] == current["_k"], "left")
    opening = s.where(F.col("_k").isNull() | ~same)
    closing_keys = s.where(F.col("_k").isNotNull() & ~same).select(F.col(key).alias("_close"))

    t = target.join(closing_keys, (target[key] == closing_keys["_close"]) & F.col("is_current"),
                    "left")
    closes = F.col("_close").isNotNull()
    updated = t.select(*[
        F.when(closes, run_date).otherwise(F.col(c)).alias(c) if c == "end_date" else
        F.when(closes, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current" else
        F.col(c) for c in columns])

    data_cols = [c for c in columns if c not in (sk, "start_date", "end_date", "is_current")]
    new_rows = opening.select(
        *[F.col(c) for c in data_cols],
        run_date.alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"))
    new_rows = with_identity(new_rows, sk, [key], _max_key(target, sk))
    return updated.unionByName(new_rows.select(*columns))
