"""Approximate nearest neighbours by counting hash collisions.

Each vector is projected on a fixed set of random lines, and each line's values
are kept as a sorted array. A query opens a window around its own value on every
line; a vector that falls into enough windows is a candidate and is compared
exactly. While a query has too few candidates, its windows widen (virtual
rehashing), until in the end they hold everything.

Vectors are split into blocks, queries too, and each pair of blocks is one unit
of work; each keeps its best few, which are then ranked together. All vectors
are indexed, however many are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.session import configure

LINES = 64
THRESHOLD = 0.7       # share of the windows that a candidate falls into
FIRST_WIDTH = 0.5     # of a window, each way; projections of unit vectors vary by about 1
WIDEN = 1.15
CANDIDATES = 2000     # wanted per query and block, at least
VECTORS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 2_000
SEED = 7


def usable(vector: Column) -> Column:
    """Not null, empty or zero, and every component finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def one_per_id(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; of rows that share an id, the one with the least components.

    Each vector is divided by a power of two that brings its largest component near 1. That changes no
    cosine, and squares of very small or large components neither vanish nor overflow."""
    rows = rows.assign(v=rows["v"].map(tuple)).sort_values(["id", "v"]) if rows["id"].duplicated().any() else rows.sort_values("id")
    rows = rows.drop_duplicates("id")
    vectors = np.stack(rows["v"].map(np.asarray))
    return rows["id"].to_numpy(), np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None]) + 0.0


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, float]]:
    """(query, vector, cosine) of the ``k`` nearest candidates of each query, the query's own id left out.

    Ids ascend. Equal vectors are searched as one, so that however many there are, they take
    one place among the candidates."""
    rows = np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
    _, first, group = np.unique(rows, return_index=True, return_inverse=True)
    members = np.split(ids[np.argsort(group, kind="stable")], np.cumsum(np.bincount(group))[:-1])
    vectors = vectors[first]
    lengths, asked = np.sqrt((vectors * vectors).sum(1)), np.sqrt((queries * queries).sum(1))
    lines = np.random.default_rng(SEED).standard_normal((LINES, vectors.shape[1]))
    values = lines @ (vectors / lengths[:, None]).T
    order = np.argsort(values, axis=1)
    ranked = np.take_along_axis(values, order, axis=1)
    centres = (queries / asked[:, None]) @ lines.T
    wanted, enough = min(len(vectors), max(CANDIDATES, k + 1)), int(np.ceil(THRESHOLD * LINES))
    width = FIRST_WIDTH
    for q in range(len(query_ids)):
        width /= WIDEN  # the last query's width is a good start, one step back
        while True:
            hit = [order[j, row.searchsorted(c - width):row.searchsorted(c + width, "right")]
                   for j, (row, c) in enumerate(zip(ranked, centres[q]))]
            near = np.flatnonzero(np.bincount(np.concatenate(hit), minlength=len(vectors)) >= enough)
            if len(near) >= wanted:
                break
            width *= WIDEN
        cosine = (vectors[near] * queries[q]).sum(1) / (lengths[near] * asked[q])
        # The query itself may be among them, so one more than k is needed, and all that tie with it.
        last = np.partition(cosine, -(k + 1))[-(k + 1)] if len(near) > k else -np.inf
        found = [(-cosine[i], i_id) for i in np.flatnonzero(cosine >= last) for i_id in members[near[i]][:k + 1]
                 if i_id != query_ids[q]]
        for score, i_id in sorted(found)[:k]:
            yield int(query_ids[q]), int(i_id), -float(score)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query by cosine: query_id, rank, vec_id, score.

    Ties go to the smaller id. Rows whose id is null, or whose vector is null, zero
    or holds null or non-finite components, take no part; only vectors of one length
    are compared. Of rows with the same id and length one counts, that with the
    least components, as a query and as a neighbour.
    """
    def ready(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(
            F.col("id").isNotNull() & usable(F.col("v"))).withColumn("n", F.size("v"))

    vectors, queries = ready(vectors), ready(queries)
    sizes = {"blocks": F.ceil(F.count("id") / VECTORS_PER_BLOCK)}
    blocks = vectors.agg(sizes["blocks"].alias("n")).first()[0] or 1
    query_blocks = queries.agg(F.ceil(F.count("id") / QUERIES_PER_BLOCK)).first()[0] or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))
    held = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", every(query_blocks))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("block", every(blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [] if left.empty or right.empty else search_block(
            *one_per_id(left), *one_per_id(right), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["n", "block", "part"]
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all others."""
    configure(spark)
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
