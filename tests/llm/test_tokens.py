"""Token ids against the tokenizer library, and counts under random edits."""

import os
import random

import numpy as np
import pytest
import tiktoken

from emporium.llm import byte_pairs, edit_counts


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.pattern, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(ranks)})


def test_ids_equal_the_library_and_decode_to_the_text(ranks, library, documents):
    rng = random.Random(4)
    texts = [t or "" for t in documents.values()] + ["a" * 5001, " " * 999, "=-" * 700, "\n\n \t x", "<|endoftext|>", "٣ é🙂中"]
    texts += ["".join(rng.choice("ab the'in\n .") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    coder = byte_pairs.BytePairs(ranks)
    ids = coder.encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode_ordinary(t) for t in texts]
    assert coder.decode(ids) == [t.encode() for t in texts]


def test_encoding_odd_rows(spark, odd_docs, library):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    got = byte_pairs.encode(odd_docs, path).collect()
    assert {r.doc_id: r.tokens for r in got} == {i: library.encode_ordinary(t) for i, t in texts.items()}
    assert byte_pairs.encode(odd_docs.limit(0), path).count() == 0
    masked = edit_counts.recount(odd_docs, edit_counts.MASKED, "[MASKED]", path).collect()
    assert {r.doc_id: r.n_tokens for r in masked} == {r.doc_id: r.n_tokens for r in got}


def test_counts_follow_edits(library):
    rng = random.Random(1)
    count = lambda word: len(library.encode_ordinary(word))
    for _ in range(300):
        text = "".join(rng.choice("ab cd'rels  \n.,12") for _ in range(rng.choice([0, 3, 40, 2000])))
        tree = edit_counts.CountTree(text, count)
        for _ in range(6):
            start = rng.randint(0, len(text))
            end = rng.randint(start, min(len(text), start + rng.choice([0, 1, 5, 300])))
            new = rng.choice(["", " ", "'", "re", "xyz 12", "  ", "\n"])
            text = text[:start] + new + text[end:]
            tree.replace(start, end, new)
            assert tree.text() == text and tree.total == count(text)


def test_an_edit_encodes_only_its_surroundings(library):
    tree = edit_counts.CountTree("some words in a row, " * 5000, lambda word: len(library.encode_ordinary(word)))
    tree.replace(50_000, 50_004, "new")
    assert tree.encoded < 100


def test_stored_trees_take_edits_run_after_run(spark, odd_docs, library, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    edit_counts.plant(odd_docs, path).write.parquet(str(tmp_path / "0"))
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rng = random.Random(2)
    for run in range(1, 4):
        edits, want = [(99, 0, 1, "no such text"), (None, 0, 0, "x"), (3, None, 2, "x"), (3, 2, 1, "x")], dict(texts)
        for i in (1, 5, 8, 9, 10):
            place = rng.randint(0, len(texts[i]))
            edits += [(i, place, place + 3, " new, 12 "), (i, place, place + 3, " new, 12 "), (i, place + 1, place + 4, "late")]
            want[i] = texts[i][:place] + " new, 12 " + texts[i][place + 3:]
        # The second edit overlaps the first, unless it starts beyond the end; equal edits count once.
        trees = spark.read.parquet(str(tmp_path / str(run - 1)))
        edit_counts.edit(trees, spark.createDataFrame(edits, "doc_id long, start int, end int, new string"), path).write.parquet(
            str(tmp_path / str(run)))
        got = {r.doc_id: r for r in spark.read.parquet(str(tmp_path / str(run))).collect()}
        texts = want
        assert {i: r.text for i, r in got.items()} == texts
        assert {i: r.n_tokens for i, r in got.items()} == {i: len(library.encode_ordinary(t)) for i, t in texts.items()}
        assert got[11].n_encoded == 0 and 0 < got[10].n_encoded < 100 < len(texts[10])
    assert edit_counts.edit(trees.limit(0), spark.createDataFrame([], "doc_id long, start int, end int, new string"), path).count() == 0
