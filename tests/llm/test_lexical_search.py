"""Ranks and scores against a plain search of every document."""

import math
import re
from collections import Counter

from emporium.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def search_all(docs, items, top=10):
    """(item, rank, document, score), from all documents (id, text) and items."""
    held = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    n = sum(1 for _, c in held if c)
    words = sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    out = []
    for item, text in items:
        asked, scores = Counter(TERM.findall((text or "").translate(LOWER))), []
        for i, c in held:
            m = 25 + 75 * c.total() * n // max(words, 1)
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, k in asked.items() if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def test_equals_a_plain_search(spark, small, documents):
    got = lexical_search.documents_for_items(spark, small).collect()
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    assert sorted(map(tuple, got)) == sorted(search_all(documents.items(), items))


def test_large_groups_of_equal_texts_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 3)
    docs = [(i, "Red  fox, red-fox!" if i % 3 else f"blue fox {i}") for i in range(900, 0, -1)] + [(1000, "fox ÉTÉ été")]
    items = [(i, text) for i, text in enumerate(["red FOX", "fox fox blue", "été", "ÉTÉ", "none", "", None, "5 7 fox"])]
    found = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(7),
                                          spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(search_all(docs, items))


def test_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, "one a b", "x"), (1, "one a b", "x"), (None, "word", "x")], "item_id long, text string, doc string")
    got = sorted(map(tuple, lexical_search.rank_documents(odd_docs, items).collect()), key=str)
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert got == sorted(search_all(docs, [(1, "one a b"), (None, "word")]), key=str)
    assert lexical_search.rank_documents(odd_docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(odd_docs, items.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "one"), (None, "one"), (4, "one")], "doc_id long, text string")
    assert [r.doc_id for r in lexical_search.rank_documents(unnamed, items.where("item_id = 1")).orderBy("rank").collect()] == [4, None, None]
