"""Landed feed tables as bronze-equivalent frames for batch jobs.

A landed feed table already carries each record's landing file and time, so
its bronze rows are one projection away: no files are listed or parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.feeds import Feed, read_feed, table_path
from emporium.functions.typed import to_bronze, typed_feed, typed_feed_with_file
from emporium.sources.landing import ANY_AGE


def landed_bronze(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    """Bronze rows of every landed record of ``feed``."""
    return to_bronze(read_feed(spark, base_dir, feed), feed)


def landed_typed(spark: SparkSession, base_dir: str, feed: Feed, full: bool = False,
                 with_file: bool = False) -> DataFrame:
    """Every landed record of ``feed`` in typed reading with ``ingest_time``
    (or with ``src_file`` and ``landed_at`` when ``with_file``)."""
    raw = read_feed(spark, base_dir, feed)
    if with_file:
        return typed_feed_with_file(raw, feed, full)
    return typed_feed(raw, feed, full)


def stream_landed_typed(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    """As :func:`landed_typed`, as a stream of the files that the feed table gains."""
    raw = read_feed(spark, base_dir, feed)
    # As a pattern, the path may be a folder or a single file; a plain path must be a folder.
    path = table_path(base_dir, feed.name).removesuffix("t") + "[t]"
    stream = spark.readStream.schema(raw.schema).option("maxFileAge", ANY_AGE).parquet(path)
    return typed_feed(stream, feed)
