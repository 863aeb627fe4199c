"""Every stage handles rows whose doc_id is null or repeats."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def once(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet").where(F.trim("text") != "")


@pytest.fixture(scope="module")
def thrice(once):
    """Every document with its id, again with its id, and without one."""
    return once.unionByName(once).unionByName(once.withColumn("doc_id", F.lit(None).cast("long")))


def test_quality_judges_every_row(spark, small, once, thrice):
    kept = corpus_pipeline.drop_low_quality(spark, thrice, small)
    assert kept.columns == thrice.columns
    held, texts = (Counter(r.text for r in df.select("text").collect()) for df in (kept, once))
    assert 0 < len(held) < len(texts) and all(n == 3 * texts[text] for text, n in held.items())


def test_one_row_of_each_group_of_near_duplicates(spark, small, once, thrice):
    ids = lambda docs: sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, small).collect())
    assert ids(thrice) == ids(once)
    unnamed = thrice.withColumn("doc_id", F.lit(None).cast("long"))
    assert corpus_pipeline.drop_near_duplicates(spark, unnamed, small).count() == len(ids(once))


def test_other_stages_keep_every_row(spark, small, thrice):
    assert corpus_pipeline.redact_personal_data(spark, thrice, small).count() == thrice.count()
    assert corpus_pipeline.encode_texts(spark, thrice, small).count() == thrice.count()


def test_mix_takes_no_row_more_than_twice(spark, small, thrice):
    most = Counter(r.doc_id for r in thrice.select("doc_id").collect())
    mixed = Counter(r.doc_id for r in corpus_pipeline.mix_sources(spark, thrice, small).select("doc_id").collect())
    assert mixed[None] > 0 and all(n <= 2 * most[i] for i, n in mixed.items())


CLASHING = ["_row", "_score", "_spans", "class_id", "tokens", "size", "label"]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_odd_texts_and_clashing_columns(spark, small, odd_docs, name, stage):
    """Null, empty, wordless, repeated and very long texts; columns named as the operators' own; no rows at all."""
    docs = odd_docs.select("doc_id", "text", "lang", "source", F.length("text").cast("bigint").alias("n_chars"),
                           *[F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in CLASHING])
    out = stage(spark, docs, small)
    rows = out.collect()
    assert {r.doc_id for r in rows} <= set(range(odd_docs.count())) and len(rows) > 0
    if name != "tokens":
        assert out.columns == docs.columns
        assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING)
    if name in ("personal data", "tokens"):
        assert len(rows) == odd_docs.count()
    if name == "near duplicates":
        # Two texts repeat, one of them with other spaces; texts of fewer than five words count as a whole.
        kept = {r.doc_id for r in rows}
        assert {3, 5} <= kept and not {4, 6} & kept
    assert stage(spark, docs.limit(0), small).count() == 0
