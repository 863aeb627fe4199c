"""Mix sources to target weights by a low-discrepancy schedule of equal-token blocks.

Each source's documents are laid end to end in a shuffled order and cut into
blocks of the same number of words. A training schedule is a row of slots; slot
i takes the van der Corput point of i, and the source whose stretch of the
cumulative weights holds the point. The slots of a source are ranked and take
its blocks in order, starting over when they run out. Any stretch of the
schedule thus holds the sources close to their weights, and no document comes
up more often than its source's target allows.

Running totals inside a source are taken over fixed buckets first, so a source
that holds most rows is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.arrays import WORD
from emporium.llm.row_keys import ROW, with_row_keys
from emporium.session import configure, run_folder

WEIGHTS = (3, 1, 2)
TOTAL = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 256
POINT_BITS = 48
CELLS = 4096
SLOTS_PER_CHUNK = 1 << 16


def n_words(text: Column) -> Column:
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))).cast("bigint")


def targets(sizes: DataFrame) -> DataFrame:
    """One row per source: its number, name, size and target, all in words.

    Sources in code point order, null last, have WEIGHTS in turn and share TOTAL
    times all words. A target stops at MOST_REPEATS times its source's size, and
    the rest is shared anew by weight. The windows hold one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "number", F.row_number().over(order)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") - 1) % len(WEIGHTS) + 1))
    # By rising cap per weight, the capped sources come first; each row asks what
    # level is left for it and those after it if all before it are capped.
    most = MOST_REPEATS * F.col("source_size")
    rising = Window.orderBy((most / F.col("weight")), "number")
    left = TOTAL * F.sum("source_size").over(Window.partitionBy()) - (F.sum(most).over(rising) - most)
    weights = F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(rising) + F.col("weight")
    levels = sources.withColumn("level", left / weights).withColumn(
        "capped", most <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("capped"), F.col("level"))).over(Window.partitionBy())
    return levels.select("number", "source", "source_size", F.when(F.col("capped"), most.cast("double"))
                         .otherwise(level * F.col("weight")).alias("target"))


def _before(df: DataFrame, bucket: str, order: list[str], value: str, into: str) -> DataFrame:
    """``df`` with ``into``: the sum of ``value`` over the rows of its number that come before."""
    earlier = Window.partitionBy("number").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy("number", bucket).agg(F.sum(value).alias("_sum")).select(
        "number", bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("number", bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("_inside", F.sum(value).over(inside) - F.col(value)).join(
        offsets, ["number", bucket]).withColumn(into, F.col("_offset") + F.col("_inside")).drop("_offset", "_inside")


def schedule(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """The slots in order: slot, number, pass, block, and words to take of the block.

    Every source gets exactly the slots its target needs; the last one may take
    part of a block. Where the points give a source a few slots too few, they
    follow at the end.
    """
    size, goal = F.col("source_size"), F.floor("target")
    needs = sources.where("source_size > 0 and target >= 1").select(
        "number", F.ceil(size / BLOCK_WORDS).alias("blocks"), F.floor(goal / size).alias("passes"), (goal % size).alias("rest")
    ).withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK_WORDS))
    up_to = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    all_slots = F.sum("slots").over(Window.partitionBy())
    needs = needs.withColumns({"high": F.sum("slots").over(up_to) / all_slots, "all_slots": all_slots}).withColumn(
        "low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
    total = needs.agg(F.max("all_slots")).first()[0] or 0
    bits = F.reverse(F.lpad(F.bin("slot"), POINT_BITS, "0"))
    points = spark.range(total).withColumnRenamed("id", "slot").withColumn(
        "point", F.conv(bits, 2, 10).cast("double") / (1 << POINT_BITS)).withColumn("cell", F.floor(F.col("point") * CELLS))
    cells = needs.select("number", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    drawn = points.join(cells, "cell").where("low <= point and point < high").select(
        "slot", "number", F.floor(F.col("slot") / SLOTS_PER_CHUNK).alias("chunk"), F.lit(1).alias("one"))
    ranked = _before(drawn, "chunk", ["slot"], "one", "rank").select("slot", "number", "rank")
    had = drawn.groupBy("number").agg(F.count(F.lit(1)).alias("had"))
    short = needs.join(had, "number", "left").withColumn("had", F.coalesce("had", F.lit(0))).where("had < slots")
    missing = short.select((F.lit(total) + F.col("number")).alias("slot"), "number",
                           F.explode(F.sequence(F.col("had"), F.col("slots") - 1)).alias("rank"))
    last = F.col("rank") == F.col("slots") - 1
    part = F.col("rest") - (F.ceil(F.col("rest") / BLOCK_WORDS) - 1) * BLOCK_WORDS
    return ranked.unionByName(missing).join(needs.drop("low", "high", "all_slots"), "number").where("rank < slots").select(
        "slot", "number", F.floor(F.col("rank") / F.col("blocks")).alias("pass"), (F.col("rank") % F.col("blocks")).alias("block"),
        F.when(last & (F.col("rest") > 0), part).otherwise(BLOCK_WORDS).alias("take"))


def blocks(numbered: DataFrame) -> DataFrame:
    """The parts of documents in each block: number, block, at (place in it), _row, doc_id, first (word) and words.

    The order follows from the ids alone. Only rows whose id is null or repeats
    are placed by their row key too, which spreads them over the whole source.
    """
    some = numbered.where("size > 0")
    repeated = some.where("doc_id is not null").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    alone = F.col("doc_id").isNotNull() & F.col("_copies").isNull()
    shuffled = some.join(repeated, "doc_id", "left").withColumn(
        "order", F.when(alone, F.xxhash64("doc_id")).otherwise(F.xxhash64("doc_id", ROW))).withColumn(
        "bucket", F.shiftrightunsigned("order", 52))
    placed = _before(shuffled, "bucket", ["order", "doc_id", ROW], "size", "start")
    end = F.col("start") + F.col("size")
    cut = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))))
    begin = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    return cut.select("number", "block", (begin - F.col("block") * BLOCK_WORDS).alias("at"), ROW, "doc_id",
                      (begin - F.col("start")).alias("first"),
                      (F.least(end, (F.col("block") + 1) * BLOCK_WORDS) - begin).alias("words"))


def mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (doc_id, text, source), and the size and target of each document's source.

    The mix has a row for each part of a document in a slot: slot, at, _row,
    doc_id, pass, first and words. Reading it by slot and at gives the training
    order. A document without words takes no part; a null source is a source of
    its own. Both results name a document by _row, as a doc_id may be null or
    repeat: the column of that name in ``docs``, or else a new key.
    """
    spark = docs.sparkSession
    at = run_folder(spark, "mixture")
    row = F.col(ROW) if ROW in docs.columns else F.monotonically_increasing_id().alias(ROW)
    docs.select(row, "doc_id", "source", n_words(F.col("text")).alias("size")).write.parquet(at)
    sizes = spark.read.parquet(at)
    targets(sizes).write.parquet(f"{at}-sources")
    sources = spark.read.parquet(f"{at}-sources")
    named = sources.withColumnRenamed("source", "_source")
    numbered = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    parts = schedule(spark, sources).join(blocks(numbered.select("number", ROW, "doc_id", "size")), ["number", "block"])
    taken = parts.withColumn("words", F.least(F.col("words"), F.col("take") - F.col("at"))).where("words > 0")
    return taken.select("slot", "at", ROW, "doc_id", "pass", "first", "words"), numbered


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix as rows of ``docs``: one per pass over a document, cut to the words that the pass takes.

    A source's last pass may end inside a document; every other row is whole.
    """
    rows = with_row_keys(docs)
    taken, numbered = mix(rows.select(ROW, "doc_id", "text", "source"))
    passes = taken.groupBy(ROW, "pass").agg(F.min("first").alias("_first"), F.sum("words").alias("_words")).join(
        numbered.select(ROW, F.col("size").alias("_size")), ROW).drop("pass")
    pieces = F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(pieces, (F.col("_first") + 1).cast("int"), F.col("_words").cast("int")), "")
    return rows.join(passes, ROW).withColumn(
        "text", F.when(F.col("_words") < F.col("_size"), part).otherwise(F.col("text"))).select(*docs.columns)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    configure(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "source")
    taken, numbered = mix(docs)
    return numbered.join(taken.groupBy(ROW).agg(F.sum("words").alias("taken")), ROW, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("bigint")).alias("taken"), "source")
