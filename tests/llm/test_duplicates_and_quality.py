"""Near duplicates against comparing every pair; the classifier on labels it never saw."""

import random

import numpy as np
from pyspark.sql import functions as F

from emporium.llm import near_duplicates as nd, quality_model
from emporium.llm.components import components


def classes_by_every_pair(texts):
    sets, root = {}, {}
    for i, text in texts.items():
        words = (text or "").split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[i] = i

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def test_classes_equal_comparing_every_pair(spark, small, documents, odd_docs):
    got = {r.doc_id: r.class_id for r in nd.duplicate_classes(spark, small).collect()}
    assert got == classes_by_every_pair(documents)
    odd = {r.doc_id: r.class_id for r in nd.near_duplicates(odd_docs).collect()}
    assert odd[4] == 3 and odd[6] == 5 and odd[0] == 0 and odd[1] == 1 and odd[2] == 2
    assert nd.near_duplicates(odd_docs.limit(0)).count() == 0


def test_a_large_family_of_edited_copies(spark):
    # Made-up copies of one text, each with a few words changed: many pairs lie just above or below the limit.
    rng = random.Random(2)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(220):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(150)] = f"n{rng.random()}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()} == classes_by_every_pair(texts)


def test_signatures_agree_as_often_as_weights_overlap():
    rng, errors = np.random.default_rng(1), []
    for _ in range(80):
        elements = rng.integers(0, 1 << 63, 40).astype(np.uint64)
        a, b = rng.uniform(0.1, 9, (2, 40))
        found = nd.dart_minhash(np.repeat([0, 1], 40), np.tile(elements, 2), np.concatenate([a, b]), 2)
        errors.append((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.02


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_quality_on_held_out_labels(spark, sf001, odd_docs):
    scores = quality_model.quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = scores.where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93
    odd = quality_model.score(odd_docs, labels.limit(0)).collect()
    assert len(odd) == odd_docs.count() and {r.score for r in odd} == {0.5}
