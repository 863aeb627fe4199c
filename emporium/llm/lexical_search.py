"""Rank documents for each query item by the terms they share, scoring equal bags of words once.

Only terms that some item holds can add to a score. So a document is first cut
down to how often it holds each of those (its bag), and to the number m that
stands for its length. Documents with the same bag and m have the same score for
every item. They are found by a hash, verified by comparing the bags, and scored
once; the classes that rank highest are then expanded into their documents.

A term is a run of ASCII letters and digits and of any characters beyond ASCII;
only A to Z are lower-cased. Null and wordless texts have no terms and are never
ranked. Equal scores rank by document key, null last; a repeated document ranks
once per row. Items that repeat under one id are taken as one item with all
their different texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.byte_pairs import steps
from emporium.session import configure, run_folder

TOP = 10
#: Items are searched in blocks of about so many characters and items, which bounds what each task holds.
BLOCK_CHARS, BLOCK_ITEMS = 1 << 17, 512
CLASSES_PER_STEP = 256


def _letters() -> np.ndarray:
    """What each byte becomes: itself, its lower-case letter, or a space between terms."""
    table = np.full(256, ord(" "), np.uint8)
    for first, last in ((ord("0"), ord("9")), (ord("a"), ord("z")), (128, 255)):
        table[first:last + 1] = np.arange(first, last + 1)
    table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


LETTERS = _letters()


def terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The terms of a string column in order: the number of the text that holds it, and the term."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.empty(0, np.int64), pa.array([], pa.large_string())
    plain = LETTERS[np.frombuffer(data, np.uint8)]
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, offsets, pa.py_buffer(plain)], offset=texts.offset))
    found = split.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    some = pc.greater(pc.binary_length(found), 0)
    return text[some.to_numpy(zero_copy_only=False)], found.filter(some)


class Items:
    """The items of one block: their vocabulary, and how often each item holds each word of it."""

    def __init__(self, texts: list[str]):
        item, found = terms(pa.array(texts, pa.string()))
        self.vocabulary = found.unique()
        place = pc.index_in(found, self.vocabulary).to_numpy()
        held, self.times = np.unique(place.astype(np.int64) * len(texts) + item, return_counts=True)
        self.term, self.item = np.divmod(held, max(len(texts), 1))
        self.n = len(texts)

    def counts(self, weights: np.ndarray) -> np.ndarray:
        """Times by term and item, as doubles while these hold every possible score exactly."""
        most = np.bincount(self.item, self.times * weights[self.term]).max(initial=0) * 1e6
        table = np.zeros((len(self.vocabulary), self.n), float if most < 2 ** 53 else np.int64)
        table[self.term, self.item] = self.times
        return table


def _bags(docs: DataFrame, key: str, text: str, items: Items) -> DataFrame:
    """row, doc, n (terms in all), terms (of the items, by number) and times of every document."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(items.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for start, end in steps(batch.column(2)):
                doc, found = terms(batch.column(2)[start:end])
                place = pc.fill_null(pc.index_in(found, known), -1).to_numpy()
                held, times = np.unique(doc[place >= 0] * len(known) + place[place >= 0], return_counts=True)
                ends = pa.array(np.searchsorted(held, np.arange(end - start + 1) * len(known)).astype(np.int32))
                yield pa.record_batch([
                    batch.column(0)[start:end], batch.column(1)[start:end],
                    pa.array(np.bincount(doc, minlength=end - start).astype(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array((held % max(len(known), 1)).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], ["row", "doc", "n", "terms", "times"])

    return docs.select(F.monotonically_increasing_id(), F.col(key), F.col(text)).mapInArrow(
        run, f"row long, doc {docs.schema[key].dataType.simpleString()}, n long, terms array<int>, times array<int>")


def _best_classes(classes: DataFrame, items: Items, weights: np.ndarray, top: int) -> DataFrame:
    """item, row, doc and score of the ``top`` classes of each item in each partition."""
    sent = classes.sparkSession.sparkContext.broadcast((items, weights))
    names = ["item", "row", "doc", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = sent.value
        counts = items.counts(weights)
        least, best = np.ones(items.n, np.int64), []
        for batch in batches:
            for start in range(0, batch.num_rows, CLASSES_PER_STEP):
                part = batch.slice(start, CLASSES_PER_STEP)
                held, times = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (3, 4))
                row = np.repeat(np.arange(len(part)), pc.list_value_length(part.column(3)).to_numpy())
                bag = np.zeros((len(part), len(counts)), counts.dtype)
                bag[row, held] = weights[held] * (1_000_000_000 * times // (1000 * times + 8 * part.column(2).to_numpy()[row]))
                scores = (bag @ counts).astype(np.int64)
                row, item = np.nonzero(scores >= least)
                found = pa.table([pa.array(item), part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)),
                                  pa.array(scores[row, item])], names)
                found = pa.concat_tables([*best, found])
                found = found.take(pc.sort_indices(found, [
                    ("item", "ascending"), ("score", "descending"), ("doc", "ascending"), ("row", "ascending")]))
                item = found["item"].to_numpy()
                nth = np.arange(len(item)) - np.searchsorted(item, item)
                best = [found.filter(pa.array(nth < top))]
                full = nth == top - 1
                least[item[full]] = found["score"].to_numpy()[full]
        for table in best:
            yield from table.combine_chunks().to_batches()

    kind = classes.schema["doc"].dataType.simpleString()
    return classes.select("row", "doc", "m", "terms", "times").mapInArrow(run, f"item long, row long, doc {kind}, score long")


def _search_block(docs: DataFrame, ids: DataFrame, items: Items, top: int, key: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    at = run_folder(spark, "lexical-search")
    _bags(docs, key, text, items).write.parquet(f"{at}/bags")
    bags = spark.read.parquet(f"{at}/bags")
    n_docs, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = bags.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()  # one row per item word
    weights = np.zeros(len(items.vocabulary), np.int64)
    weights[holders["term"]] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders["count"]]

    length = F.expr(f"25L + (75L * n * {n_docs}L) div {max(n_terms, 1)}L")
    same = Window.partitionBy(F.xxhash64("m", "terms", "times"), "m", "terms", "times").orderBy(
        F.col("doc").asc_nulls_last(), "row")
    first = F.col("nth") == 1
    # No more than ``top`` documents of a class can be in a result, so a class of any size stays small here.
    bags.where("size(terms) > 0").withColumn("m", length).select(
        "row", "doc", "m", "terms", "times", F.row_number().over(same).alias("nth"),
        F.first("row").over(same.rowsBetween(Window.unboundedPreceding, 0)).alias("class")).where(
        F.col("nth") <= top).select("class", "row", "doc", "m", "nth", *[
            F.when(first, F.col(c)).alias(c) for c in ("terms", "times")]).write.parquet(f"{at}/members")
    members = spark.read.parquet(f"{at}/members")

    def highest(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc").asc_nulls_last(), "row")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    best = highest(_best_classes(members.where(first), items, weights, top)).select("item", "score", F.col("row").alias("class"))
    return highest(best.join(members.select("class", "row", "doc"), "class")).join(ids, "item").select(
        "item_id", "rank", F.col("doc").alias(key), "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text") -> DataFrame:
    """item_id, rank (from 1), ``key`` and score: the ``top`` highest-scoring documents of each item (item_id, text)."""
    spark = docs.sparkSession
    whole = items.select("item_id", "text").distinct().groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    n, chars = whole.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(n / BLOCK_ITEMS), math.ceil(chars / BLOCK_CHARS))
    numbered, found = whole.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), []
    for block in range(blocks):
        rows = numbered.where(F.col("block") == block).collect()
        ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)],
                                    f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(_search_block(docs, ids, Items([r.text for r in rows]), top, key, text))
    return reduce(DataFrame.unionByName, found)


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, rare words counting more."""
    configure(spark)
    docs, items = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs.select("doc_id", "text"), items)
