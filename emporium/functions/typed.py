"""Typed reading of landed text, as built-in column expressions.

Rules: trim spaces; an empty value is NULL. INT is an optional ``-`` and
digits. DECIMAL(10,2) is an optional ``-``, digits, and optionally ``.`` and
digits, rounded half up to cents. DOUBLE has the same form, unrounded.
TIMESTAMP is ``YYYY-MM-DD HH:MM:SS`` in UTC, or the same with ``T`` for the
space and an optional trailing ``Z``, and must be a real calendar time. Any
other non-empty text is a *misfit*: it reads as NULL and its original text is
kept in ``_rescued_data``.

Everything here is a JVM expression, so typing stays inside whole-stage
code generation and works the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.feeds import (
    DECIMAL, DOUBLE, INT, LANDED_AT, SOURCE_FILE, STRING, TIMESTAMP, Feed,
)

INT_FORM = r"^-?[0-9]+$"
NUMBER_FORM = r"^-?[0-9]+(\.[0-9]+)?$"
TIMESTAMP_FORM = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                  r"( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)$")


def cleaned(text: Column) -> Column:
    """Trimmed text, with an empty value as NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed != F.lit(""), trimmed)


def as_int(text: Column) -> Column:
    t = cleaned(text)
    return F.when(t.rlike(INT_FORM), t.try_cast("int"))


def as_decimal(text: Column) -> Column:
    # A string-to-decimal cast rounds half up; values too wide for
    # DECIMAL(10,2) become NULL like any other misfit.
    t = cleaned(text)
    return F.when(t.rlike(NUMBER_FORM), t.try_cast("decimal(10,2)"))


def as_double(text: Column) -> Column:
    t = cleaned(text)
    return F.when(t.rlike(NUMBER_FORM), t.try_cast("double"))


def as_timestamp(text: Column) -> Column:
    # The zone is spelled out so the result does not depend on the session.
    t = cleaned(text)
    canonical = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8), F.lit("Z"))
    return F.when(
        t.rlike(TIMESTAMP_FORM),
        F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


READERS = {INT: as_int, DECIMAL: as_decimal, DOUBLE: as_double, TIMESTAMP: as_timestamp}


def typed_value(text: Column, kind: str) -> Column:
    """The typed reading of one text column; strings stay exactly as landed."""
    if kind == STRING:
        return text
    return READERS[kind](text)


def is_misfit(text: Column, kind: str) -> Column:
    """True when non-empty text does not read as its type."""
    if kind == STRING:
        return F.lit(False)
    return cleaned(text).isNotNull() & typed_value(text, kind).isNull()


def rescued_data(columns: list[tuple[str, str]], surplus: Column | None = None) -> Column:
    """A compact JSON object of each misfit column's original text, in column
    order, then the entries of the ``surplus`` map; NULL when there are none."""
    typed = [(c, k) for c, k in columns if k != STRING]
    parts = []
    if typed:
        entries = []
        for name, kind in typed:
            entries += [F.lit(name), F.when(is_misfit(F.col(name), kind), F.col(name))]
        parts.append(F.map_filter(F.create_map(*entries), lambda _k, v: v.isNotNull()))
    if surplus is not None:
        parts.append(surplus)
    if not parts:
        return F.lit(None).cast("string")
    rescued = F.map_concat(*parts) if len(parts) > 1 else parts[0]
    return F.when(F.size(rescued) > 0, F.to_json(rescued))


def typed_columns(feed: Feed, full: bool = False) -> list[Column]:
    """Business columns in typed reading. ``full`` also types columns that
    bronze keeps as text (geolocation coordinates)."""
    out = []
    for name in feed.names:
        kind = feed.kind(name) if full else feed.bronze_kind(name)
        out.append(typed_value(F.col(name), kind).alias(name))
    return out


def typed_feed(feed_df: DataFrame, feed: Feed, full: bool = False) -> DataFrame:
    """A landed feed in typed reading, with ``ingest_time`` = ``landed_at``."""
    return feed_df.select(*typed_columns(feed, full), F.col(LANDED_AT).alias("ingest_time"))


def typed_feed_with_file(feed_df: DataFrame, feed: Feed, full: bool = False) -> DataFrame:
    """As :func:`typed_feed`, keeping ``src_file`` and ``landed_at``."""
    return feed_df.select(*typed_columns(feed, full), F.col(SOURCE_FILE), F.col(LANDED_AT))


def bronze_columns(feed: Feed, surplus: Column | None = None) -> list[Column]:
    """Bronze row: typed business columns, misfit and surplus text, source file and time."""
    kinds = [(c, feed.bronze_kind(c)) for c in feed.names]
    return [
        *typed_columns(feed),
        rescued_data(kinds, surplus).alias("_rescued_data"),
        F.col(SOURCE_FILE).alias("_source_file"),
        F.col(LANDED_AT).alias("ingest_time"),
    ]


def to_bronze(feed_df: DataFrame, feed: Feed, surplus: Column | None = None) -> DataFrame:
    """Turn landed records (text columns plus src_file and landed_at) into
    bronze rows. ``surplus`` maps names to the text of fields beyond the
    feed's columns. Works on batch and streaming frames alike."""
    return feed_df.select(*bronze_columns(feed, surplus))
