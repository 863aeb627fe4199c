"""CSV landing folders: one folder per feed, one headered CSV file per landing.

Files are read with every column as text, bound to the feed's header, with
``"`` as both quote and escape character (a doubled quote is a literal
quote). Reviews are parsed multi-line because their text spans lines. Each
record carries its file's landing-relative path and modification time, which
is when the file landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporium.feeds import LANDED_AT, REVIEWS, SOURCE_FILE, Feed

# File streams skip files much older than the newest one unless told otherwise.
ANY_AGE = "36500d"

# Feeds whose quoted values may hold line breaks.
MULTILINE_FEEDS = {REVIEWS.name}


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


# The widest header that a feed with changing headers may have; a wider one is an error.
MOST_COLUMNS = 100
SURPLUS = "_surplus"


def stream_any_header(spark: SparkSession, landing_root: str, feed: Feed,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of records from files whose headers may differ from the feed's and
    from each other. ``_fields`` holds a record's fields in file order; each
    file's header comes as a record too, for :func:`bind_by_header`."""
    places = [f"_c{i}" for i in range(MOST_COLUMNS + 1)]
    reader = _reader(spark.readStream, feed, places).option("header", "false").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.csv(f"{landing_root.rstrip('/')}/{feed.folder}")
    return with_landing_columns(records.select(F.array(*places).alias("_fields"), "_metadata"), feed, ["_fields"])


def bind_by_header(records: DataFrame, feed: Feed) -> DataFrame:
    """Whole files of :func:`stream_any_header` as columns named by each file's own header.

    The feed's columns come first, then added ones by name. A column that a
    file lacks is NULL in its records. Text in fields that the header gives no
    name of their own, as after an unquoted comma, goes to the ``_surplus`` map
    as ``_c7``, ``_c8`` and so on, by place. A file without a header, or with a
    header or record of more than MOST_COLUMNS fields, stops the load."""
    names = F.array(*[F.lit(c) for c in feed.names])
    is_header = 2 * F.size(F.array_intersect("_fields", names)) > len(feed.names)
    headers = records.where(is_header).groupBy(SOURCE_FILE).agg(F.first("_fields").alias("_header"))
    # One row per different column name.
    found = {r[0] for r in headers.select(F.explode("_header")).distinct().collect()} - {None}
    added = sorted(found - set(feed.names))
    stop = lambda why: F.raise_error(F.concat(F.lit(why), F.col(SOURCE_FILE))).cast("array<string>")
    header = F.when(F.col("_header").isNull(), stop("No header in ")).when(
        F.get("_header", F.lit(MOST_COLUMNS)).isNotNull(), stop("Too many columns in ")).otherwise(F.col("_header"))
    rows = records.where(~is_header).join(headers, SOURCE_FILE, "left").withColumn("_header", header)
    value = lambda name: F.get("_fields", F.array_position("_header", name).cast("int") - 1).alias(name)
    fields = F.when(F.get("_fields", F.lit(MOST_COLUMNS)).isNotNull(), stop("Too many fields in a record of ")).otherwise(
        F.col("_fields"))
    placed = F.transform(fields, lambda text, i: F.struct(i.alias("at"), text.alias("text")))
    unnamed = F.filter(placed, lambda f: f["text"].isNotNull() & (F.coalesce(
        F.array_position("_header", F.get("_header", f["at"])), F.lit(0)) != f["at"] + 1))
    surplus = F.map_from_entries(F.transform(unnamed, lambda f: F.struct(
        F.concat(F.lit("_c"), f["at"].cast("string")), f["text"])))
    return rows.select(*[value(c) for c in [*feed.names, *added]], surplus.alias(SURPLUS), SOURCE_FILE, LANDED_AT)


def _reader(reader, feed: Feed, columns: list[str] | None = None):
    return (
        reader.schema(text_schema(columns or feed.names))
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        # Header names must match the schema position by position, so a
        # reordered header fails loudly instead of silently swapping columns.
        .option("enforceSchema", "false")
        .option("multiLine", "true" if feed.name in MULTILINE_FEEDS else "false")
    )


# A character that text files don't hold, so that a reader keeps each line whole.
NO_SEPARATOR = "\u0001"


def stream_unquoted(spark: SparkSession, landing_root: str, feed: Feed,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of records from headered files whose values are never quoted.

    A comma inside a value splits it there and moves the later fields right, so a
    record may have more fields than the header. Fields bind by position, an empty
    one is NULL, and those beyond the header go to the ``_surplus`` map as ``_c7``,
    ``_c8`` and so on, empty ones as ``""``."""
    reader = (spark.readStream.schema(text_schema(["_line"])).option("header", "true")
              .option("sep", NO_SEPARATOR).option("quote", "").option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.csv(f"{landing_root.rstrip('/')}/{feed.folder}")
    width = len(feed.names)
    fields = F.split("_line", ",", -1)
    value = lambda i: F.nullif(F.get(fields, F.lit(i)), F.lit(""))
    beyond = F.slice(fields, width + 1, F.greatest(F.size(fields) - width, F.lit(0)))
    surplus = F.map_from_entries(F.transform(beyond, lambda text, i: F.struct(
        F.concat(F.lit("_c"), (i + width).cast("string")), text)))
    named = lines.select(*[value(i).alias(c) for i, c in enumerate(feed.names)], surplus.alias(SURPLUS), "_metadata")
    return with_landing_columns(named, feed, [*feed.names, SURPLUS])


def with_landing_columns(records: DataFrame, feed: Feed,
                         columns: list[str] | None = None) -> DataFrame:
    """Add ``src_file`` (folder/file name, relative to the landing root) and
    ``landed_at`` (the file's modification time) from file metadata."""
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return records.select(
        *(columns or feed.names),
        F.concat(F.lit(f"{feed.folder}/"), name).alias(SOURCE_FILE),
        F.col("_metadata.file_modification_time").alias(LANDED_AT),
    )


def read_landing(spark: SparkSession, landing_root: str, feed: Feed) -> DataFrame:
    """Batch read of every landed file of ``feed``."""
    path = f"{landing_root.rstrip('/')}/{feed.folder}"
    return with_landing_columns(_reader(spark.read, feed).csv(path), feed)


def stream_landing(spark: SparkSession, landing_root: str, feed: Feed,
                   max_files_per_trigger: int | None = None,
                   columns: list[str] | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream of records from files not taken in before, oldest file first.

    The stream's checkpoint remembers every file taken in, so a restarted
    load neither repeats nor skips a file, however old it is when it lands.
    ``max_files_per_trigger`` or ``max_bytes_per_trigger``
    bounds each micro-batch. Landed files are small, so a bound on their number
    gives many micro-batches of little data, each with the full cost of one.
    """
    path = f"{landing_root.rstrip('/')}/{feed.folder}"
    reader = _reader(spark.readStream, feed, columns).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return with_landing_columns(reader.csv(path), feed)


def landing_files(spark: SparkSession, landing_root: str, feed: Feed) -> DataFrame:
    """Landed files of ``feed`` with their landing time and size in bytes.

    Uses the binary file source without its ``content`` column, so only file
    metadata is listed and nothing is read."""
    path = f"{landing_root.rstrip('/')}/{feed.folder}"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return files.select(
        F.concat(F.lit(f"{feed.folder}/"), name).alias("path"),
        F.col("modificationTime").alias(LANDED_AT),
        F.col("length").alias("bytes"),
    )
