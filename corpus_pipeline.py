"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; ``run`` writes
it as Parquet and reads it back as the next stage's documents. A doc_id may be
null or repeat: stages tell rows apart by keys of their own. Columns beyond
those of documents are carried along, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import byte_pairs, mixture, near_duplicates, personal_data, quality_model
from emporium.llm.row_keys import ROW, with_row_keys
from emporium.session import configure, run_folder


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
USED = ("doc_id", "text", "lang", "source", "n_chars")


def carrying_others(stage: Stage) -> Stage:
    """``stage`` with the columns that no stage uses packed into one, so that they clash with no name of its own."""
    @wraps(stage)
    def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in USED]
        if not others:
            return stage(spark, docs, base_dir)
        own = [c for c in docs.columns if c in USED]
        done = stage(spark, docs.select(*own, F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others")), base_dir)
        if "_others" not in done.columns:
            return done
        return done.select(*[F.col(f"_others.`{c}`") if c in others else F.col(c) for c in docs.columns])
    return packed


@carrying_others
def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    scored = quality_model.score(docs, labels, keep=docs.columns, into="_score")
    return scored.where(F.col("_score") >= quality_model.THRESHOLD).select(*docs.columns)


@carrying_others
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, null being the largest."""
    rows = with_row_keys(docs)
    classes = near_duplicates.near_duplicates(rows, ROW).join(rows.select(ROW, "doc_id"), ROW)
    kept = classes.groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW)).alias("first"))
    return rows.join(kept.select(f"first.{ROW}"), ROW, "left_semi").select(*docs.columns)


@carrying_others
def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = personal_data.find_personal_data(docs, into="_spans")
    clean = found.withColumn("text", personal_data.redact(F.col("text"), F.col("_spans")))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


@carrying_others
def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the shares that their sources' weights ask for, some repeated, some left out."""
    return mixture.mixed_texts(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """doc_id, n_tokens and the token ids of every text."""
    return byte_pairs.encode(docs, byte_pairs.default_ranks())


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir`` and return the last one's table."""
    configure(spark)
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
