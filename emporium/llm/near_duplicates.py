"""Group near-duplicate texts with weighted MinHash by darts.

Texts are compared as sets of five-word shingles. To sketch a text, darts are
thrown into a region per shingle, as wide as its weight and as high as needed;
where a dart lands depends on the shingle alone, so equal shingles catch equal
darts. Every dart belongs to one coordinate, and the earliest dart of each
coordinate is the signature: two texts agree on a coordinate with the
probability of their (weighted) Jaccard similarity. The cost is that of the
darts, not of shingles times coordinates.

Signatures are cut into bands, and texts that share a band are compared by
their whole shingle sets. Equal sets are merged first. In a bucket every text is
compared with one leader, different buckets choosing different leaders. Where
that leaves a bucket's texts in several groups, those outside the largest group
are compared with the whole bucket, in blocks. So a large family of copies is
not expanded into all of its pairs, and no link in a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.components import components
from emporium.llm.row_keys import ROW, with_row_keys
from emporium.llm.words import Words, mix, read_words
from emporium.session import configure, run_folder

RUN = 5
SIMILAR = 0.8
BANDS, BAND_SIZE = 25, 5  # at a similarity of 0.8, one pair in 20,000 shares no band
COORDINATES = BANDS * BAND_SIZE
BLOCK = 128
TEXTS_PER_BATCH = 1000
_ODD = np.random.default_rng(3).integers(1, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the different shingles, sorted; a text of under five words is one shingle."""
    n, counts = len(words.doc), words.counts()
    sums, whole = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(RUN):
        same = np.zeros(n, bool)
        same[:n - k] = words.doc[k:] == words.doc[:n - k]
        sums[same] += np.concatenate([words.hash[k:], np.zeros(min(k, n), np.uint64)])[same] * _ODD[k]
        whole &= same
    first = np.concatenate([[True], words.doc[1:] != words.doc[:-1]])[:n]
    kept = whole | (first & (counts[words.doc] < RUN))
    doc, found = words.doc[kept], mix(sums[kept])
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])])[:len(doc)]
    return doc[new], found[new]


def _poisson(mean: float) -> np.ndarray:
    """The distribution function of a Poisson variable, up to where it is 1."""
    n = np.arange(int(mean + 12 * mean ** 0.5 + 20))
    return np.cumsum(np.exp(n * np.log(mean) - mean - np.concatenate([[0], np.cumsum(np.log(n[1:]))])))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0 ** -53


def _bands(highest: float, first: float, step: int) -> Iterator[tuple[float, float]]:
    low, high = 0.0, first
    while low < highest:
        yield low, high
        low, high = high, high * step


def dart_minhash(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """The signatures (``docs`` by COORDINATES) of weighted sets, given as rows of set number, element hash, weight.

    A signature holds when the earliest dart of each coordinate came; that time
    tells the dart. An empty set has infinity throughout.
    """
    out = np.full(docs * COORDINATES, np.inf)
    total = np.bincount(doc, weight, docs)
    until = COORDINATES * (np.log(COORDINATES) + 3) / np.maximum(total, 1e-300)
    open_docs = total > 0
    while open_docs.any():
        rows = np.flatnonzero(open_docs[doc])
        for i, (left, right) in enumerate(_bands(weight[rows].max(), 1.0, 2)):
            for j, (early, late) in enumerate(_bands(until[doc[rows]].max(), 1 / 16, 4)):
                here = rows[(weight[rows] > left) & (until[doc[rows]] > early)]
                seed = mix(element[here] + np.uint64((i * 64 + j + 1) * int(_ODD[8]) % (1 << 64)))
                n = np.searchsorted(_poisson((right - left) * (late - early)), _unit(seed), "right")
                thrower = np.repeat(np.arange(len(here)), n)
                nth = np.arange(len(thrower)) - np.repeat(np.cumsum(n) - n, n)
                dart = mix(seed[thrower] + (nth.astype(np.uint64) + np.uint64(1)) * _ODD[9])
                across = left + (right - left) * _unit(mix(dart ^ _ODD[10]))
                when = early + (late - early) * _unit(mix(dart ^ _ODD[11]))
                row = here[thrower]
                hit = (across < weight[row]) & (when < until[doc[row]])
                cell = doc[row[hit]] * COORDINATES + (dart[hit] % np.uint64(COORDINATES)).astype(np.int64)
                np.minimum.at(out, cell, when[hit])
        open_docs &= np.isinf(out.reshape(docs, -1)).any(1)
        until = np.where(open_docs, 2 * until, until)
    return out.reshape(docs, COORDINATES)


def _sketch(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    salt = np.arange(1, BANDS + 1, dtype=np.uint64) * _ODD[12]
    for batch in batches:
        for start, stop, words in read_words(batch.column(1)):
            doc, found = shingles(words)
            n = stop - start
            times = dart_minhash(doc, found, np.ones(len(doc)), n).view(np.uint64).reshape(n, BANDS, BAND_SIZE)
            bands = mix((mix(times) * _ODD[:BAND_SIZE]).sum(2) + salt).view(np.int64)
            sums = np.zeros((2, n), np.uint64)
            np.add.at(sums[0], doc, mix(found))
            np.add.at(sums[1], doc, mix(found ^ _ODD[13]))
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=n))]).astype(np.int32)
            yield pa.record_batch([
                batch.column(0)[start:stop], pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), pa.array(bands.ravel())),
                pa.ListArray.from_arrays(ends, pa.array((found >> np.uint64(32)).astype(np.uint32).view(np.int32))),
            ], names)


def _groups_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the block's similar texts, at most one per text."""
    sets = list(block["shingles"])
    sizes = np.array([len(s) for s in sets], np.float32)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    shared = times[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        member = np.zeros((len(sets), 4096), np.float32)
        member[row[part], column[part] - low] = 1
        common += member @ member.T
    similar = common >= SIMILAR * (sizes[:, None] + sizes - common)
    label = np.arange(len(sets))
    while True:
        least = np.where(similar, label, len(sets)).min(1)
        least = np.minimum(label, least)
        if (least == label).all():
            break
        label = least
    ids = block["id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[label]})[label != np.arange(len(sets))]


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and class_id of every text: the smallest key among the texts that chains of similar texts join.

    Two texts are similar if their sets of five-word shingles have a Jaccard
    similarity of SIMILAR or more. A null text or one without words is a class
    of its own. ``key`` must be a bigint without repeats.
    """
    spark = docs.sparkSession
    at = run_folder(spark, "near-duplicates")
    # A batch of texts or shingle sets waits in memory on both sides of each Python worker.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    names = ["id", "set_a", "set_b", "bands", "shingles"]
    docs.select(F.col(key).cast("bigint"), text).mapInArrow(
        lambda batches: _sketch(batches, names),
        "id long, set_a long, set_b long, bands array<long>, shingles array<int>").write.parquet(f"{at}/sketches")
    sketches = spark.read.parquet(f"{at}/sketches")

    # Texts with equal sets stand as one, under the smallest id.
    some = sketches.where("size(shingles) > 0")
    equal = some.groupBy("set_a", "set_b").agg(F.min(F.struct(
        "id", "bands", F.size("shingles").alias("n"))).alias("first")).select("set_a", "set_b", "first.*")
    equal.write.parquet(f"{at}/equal")
    equal = spark.read.parquet(f"{at}/equal")
    members = equal.select("id", "n", F.explode("bands").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("id", "bucket"), "id", "n")).alias("leader"), F.count("id").alias("held")
    ).where("held > 1").select("bucket", "held", F.col("leader.id").alias("leader"), F.col("leader.n").alias("m"))
    members.join(leaders, "bucket").write.parquet(f"{at}/buckets")
    buckets = spark.read.parquet(f"{at}/buckets")

    # Most texts share no bucket. Their shingle sets, the bulk of the sketches, are left behind here.
    sketches.select("id", "shingles").join(buckets.select("id").distinct(), "id", "left_semi").write.parquet(f"{at}/sets")
    sets = spark.read.parquet(f"{at}/sets")
    pairs = buckets.where((F.col("id") != F.col("leader")) & (
        F.least("n", "m") >= SIMILAR * F.greatest("n", "m"))).select("id", "leader").distinct()
    common = F.size(F.array_intersect("shingles", "others"))
    compared = pairs.join(sets, "id").join(sets.select(F.col("id").alias("leader"), F.col("shingles").alias("others")), "leader")
    compared.where(common >= SIMILAR * (F.size("shingles") + F.size("others") - common)).select(
        F.col("id").alias("a"), F.col("leader").alias("b")).write.parquet(f"{at}/links")
    links = spark.read.parquet(f"{at}/links")
    roots = components(links)

    # Buckets whose texts are still in several groups. Those with the same texts count once.
    # Only texts outside a bucket's largest group (strays) need comparing, each with the whole bucket.
    grouped = buckets.where("held > 2").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("root", "id").alias("root"))
    undecided = grouped.groupBy("bucket", "root").agg(
        F.count("id").alias("n"), F.expr("bit_xor(xxhash64(id))").alias("texts")).groupBy("bucket").agg(
        F.sum("n").alias("held"), F.max(F.struct("n", "root")).alias("largest"), F.expr("bit_xor(texts)").alias("texts")
    ).where("held > largest.n").groupBy("texts", "held", "largest").agg(F.min("bucket").alias("bucket"))
    in_shards = lambda n: F.ceil(n / BLOCK).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    dealt = grouped.join(undecided.select(
        "bucket", F.col("largest.root").alias("main"), in_shards(F.col("held")).alias("shards"),
        in_shards(F.col("held") - F.col("largest.n")).alias("stray_shards")), "bucket").withColumns({
            "shard": F.pmod(F.xxhash64("id"), "shards").cast("int"),
            "stray": F.when(F.col("root") != F.col("main"), F.pmod(F.xxhash64("id"), "stray_shards").cast("int"))})
    cell = lambda stray, shard: F.struct(stray.alias("stray"), shard.alias("shard"))
    as_member = F.transform(every(F.col("stray_shards")), lambda i: cell(i, F.col("shard")))
    as_stray = F.transform(every(F.col("shards")), lambda i: cell(F.col("stray"), i))
    blocks = dealt.select("bucket", "id", F.explode(F.when(F.col("stray").isNull(), as_member).otherwise(
        F.array_union(as_member, as_stray))).alias("cell")).select("bucket", "cell.*", "id")
    blocks.join(sets, "id").groupBy("bucket", "stray", "shard").applyInPandas(
        _groups_in_block, "a long, b long").write.parquet(f"{at}/more-links")
    more = spark.read.parquet(f"{at}/more-links")
    if not more.isEmpty():
        roots = components(links.unionByName(more))

    named = equal.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "set_a", "set_b", F.coalesce("root", "id").alias("class_id"))
    return sketches.select("id", "set_a", "set_b").join(named, ["set_a", "set_b"], "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"))


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As :func:`near_duplicates`, for a ``key`` of any type that may be null or repeat; null is never the smallest."""
    rows = with_row_keys(docs)
    named = near_duplicates(rows, ROW, text).join(rows.select(ROW, key), ROW)
    least = named.groupBy("class_id").agg(F.min(key).alias("_least"))
    return named.join(least, "class_id").select(key, F.col("_least").alias("class_id"))


def duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id; null if none of its documents has an id."""
    configure(spark)
    return classes(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
