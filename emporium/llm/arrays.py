"""Small array expressions that the text operators share. All run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 512


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _scan(values: Column) -> Column:
    """0, then the running sums of a short array."""
    return F.aggregate(values, F.array(F.lit(0).cast("bigint")),
                       lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def running_sums(values: Column) -> Column:
    """The running sums of a non-empty array of any length.

    Appending to an array copies it, so the sums are built in blocks, which
    keeps the cost near linear for arrays of many thousand entries.
    """
    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
    blocks = F.transform(starts, lambda b: _scan(F.slice(values, b * BLOCK + 1, BLOCK)))
    return let(blocks, lambda done: let(
        _scan(F.transform(done, lambda b: F.element_at(b, -1))),
        lambda before: F.flatten(F.transform(done, lambda b, i: F.transform(
            F.slice(b, 2, BLOCK), lambda x: x + before[i])))))
