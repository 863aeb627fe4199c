"""The lexicon learns planted words, sees through disguises and spares harmless phrases."""

import random

import pytest
from pyspark.sql import functions as F

from emporium.llm import toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    # Made-up texts: "vilex" and words that begin with "grumb" are toxic, but not in "vilex lamp".
    rng = random.Random(3)
    plain = ["".join(rng.choice("abcdefghi") for _ in range(5)) for _ in range(400)]
    rows = []
    for i in range(3000):
        words, toxic = [rng.choice(plain) for _ in range(rng.choice([8, 40, 300]))], int(i % 4 == 0)
        if toxic:
            for _ in range(1 + len(words) // 30):
                words.insert(rng.randint(0, len(words)), rng.choice(["vilex", "Vílex", "v1l3x", "grumb" + rng.choice(plain)]))
        elif i % 24 == 1:
            words += ["vilex", "lamp"]
        rows.append((i, " ".join(words) + ".", toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4).cache()


def test_held_out_texts_get_their_label(corpus):
    got = toxicity.score(corpus.select("doc_id", "text"), corpus.select("doc_id", "toxic")).join(corpus, "doc_id")
    held = got.where(toxicity.remainder(F.col("doc_id")) == 1).withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))
    n, right = held.agg(F.count("score"), F.sum((F.col("predicted") == F.col("toxic")).cast("int"))).first()
    assert n > 900 and right >= 0.99 * n


def test_held_out_labels_are_not_learned(corpus):
    docs, labels = corpus.select("doc_id", "text"), corpus.select("doc_id", "toxic")
    turned = labels.withColumn("toxic", F.when(toxicity.remainder(F.col("doc_id")) == 1, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert sorted(toxicity.score(docs, labels).collect()) == sorted(toxicity.score(docs, turned).collect())


def test_folding():
    assert toxicity.fold("Іdіоt, 1D10T! ídi​ot ＩＤＩＯＴ 455 10.5 a1b") == ["idiot", "idiot", "idiot", "idiot", "aib"]
    assert toxicity.fold(None) == toxicity.fold(" \n") == []


def test_exceptions_cover_only_their_own_words():
    words = toxicity.Lexicon({" vilex ": 2.0, " grumb": 1.0}, [" vilex lamp "])
    assert words.matches(" a vilex lamp vilex grumbly ") == {13: 2.0, 19: 1.0}
    assert toxicity.Lexicon({}).value(["vilex"]) == 0


def test_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (None, 0), (3, None), (3, 0), (3, 1)], "doc_id long, toxic int")
    got = toxicity.score(odd_docs, labels).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.score <= 1 for r in got)
    assert toxicity.score(odd_docs.limit(0), labels).count() == 0
    assert {r.score for r in toxicity.score(odd_docs, labels.limit(0)).collect()} == {0.0}
