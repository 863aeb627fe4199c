"""Token counts that follow edits without encoding texts again.

A text's pre-tokens (the stretches that a tokenizer encodes one by one) are kept
in small blocks under a segment tree that sums characters and tokens. An edit
finds its block by descending the tree, splits and encodes only the words it
touches and a little context, and updates the sums above them.

Splitting looks a few characters ahead, never back. So words that end well
before an edit stay, and as soon as a new word ends where an old one ended, all
later words stay as well.

``plant`` turns texts into a table of trees and ``edit`` applies a table of edits to
it, so that the next run takes up where the last one stopped. ``recount`` does both at
once for edits that a pattern finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.byte_pairs import SPLIT, default_ranks, read_ranks
from emporium.session import configure

BLOCK = 32
CONTEXT = 4  # characters; the pattern looks at most three ahead
#: A stored tree: the text, each block's word lengths and tokens, the text's tokens, characters encoded in the last run.
TREE = "text string, blocks array<struct<chars: array<int>, tokens: bigint>>, n_tokens long, n_encoded long"
#: E-mail addresses and long numbers, which many corpora mask.
MASKED = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]++|[0-9][0-9 ().-]{5,}[0-9]"


class CountTree:
    """The pre-tokens of one text, with ``count`` giving the tokens of each.

    ``stored`` is what :meth:`state` gave for the same text; nothing is encoded then."""

    def __init__(self, text: str, count: Callable[[str], int], stored: list[dict] | None = None):
        self.count, self.encoded = count, 0
        if stored is None:
            words = SPLIT.findall(text)
            self.blocks = [words[i:i + BLOCK] for i in range(0, len(words), BLOCK)] or [[]]
            sums = [sum(map(count, block)) for block in self.blocks]
        else:
            ends = accumulate(n for block in stored for n in block["chars"])
            self.blocks = [[text[end - n:end] for n, end in zip(block["chars"], ends)] for block in stored] or [[]]
            sums = [block["tokens"] for block in stored]
        self.leaves = 1 << (len(self.blocks) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        self.tokens[self.leaves:self.leaves + len(sums)] = sums
        for i, block in enumerate(self.blocks, self.leaves):
            self.chars[i] = sum(map(len, block))
        for i in range(self.leaves - 1, 0, -1):
            self._add_up(i)

    def state(self) -> list[dict]:
        """Word lengths and tokens of each block. Empty blocks go, and overgrown ones are split."""
        out = []
        for i, block in enumerate(self.blocks, self.leaves):
            if len(block) <= 4 * BLOCK:
                parts = [(block, self.tokens[i])] if block else []
            else:
                parts = [(part, sum(map(self.count, part))) for part in (
                    block[at:at + BLOCK] for at in range(0, len(block), BLOCK))]
            out += [{"chars": list(map(len, part)), "tokens": tokens} for part, tokens in parts]
        return out

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(map("".join, self.blocks))

    def _find(self, place: int) -> tuple[int, int, int]:
        """Block, word and start of the word that holds character ``place``, or of the end."""
        i, start = 1, 0
        while i < self.leaves:
            i *= 2
            if place >= start + self.chars[i] and self.chars[i + 1]:
                start, i = start + self.chars[i], i + 1
        block = i - self.leaves
        for word, text in enumerate(self.blocks[block]):
            if place < start + len(text):
                return block, word, start
            start += len(text)
        return block, len(self.blocks[block]), start

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        first, word, at = self._find(max(0, start - CONTEXT))
        old, last, reach = self.blocks[first][word:], first, end - at + 4 * CONTEXT
        while True:
            while sum(map(len, old)) < reach and last + 1 < len(self.blocks):
                last += 1
                old = old + self.blocks[last]
            text = "".join(old)
            fresh = SPLIT.findall(text[:start - at] + new + text[end - at:])
            if last + 1 == len(self.blocks):
                break
            moved, place, ends = len(new) - (end - start), 0, {}
            for i, w in enumerate(old, 1):
                place += len(w)
                ends[place + moved] = i
            place = 0
            for i, w in enumerate(fresh, 1):
                place += len(w)
                if place in ends and start - at + len(new) <= place <= len(text) + moved - CONTEXT:
                    fresh = fresh[:i] + old[ends[place]:]
                    break
            else:
                reach *= 2
                continue
            break
        self.encoded += len(new) + min(len(text), end - at + CONTEXT) - (end - start)
        self.blocks[first] = self.blocks[first][:word] + fresh
        for i in range(first + 1, last + 1):
            self.blocks[i] = []
        for i in range(first + self.leaves, last + self.leaves + 1):
            block = self.blocks[i - self.leaves]
            self.chars[i], self.tokens[i] = sum(map(len, block)), sum(map(self.count, block))
            above = i // 2
            while above:
                self._add_up(above)
                above //= 2


def _counter(ranks: list[bytes]) -> Callable[[str], int]:
    """The number of tokens of a word, remembered for words seen before."""
    coder = tiktoken.Encoding("bytes", pat_str=SPLIT.pattern, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(ranks)})
    known = {}

    def count(word: str) -> int:
        if word not in known:
            if len(known) > 500_000:
                known.clear()
            known[word] = len(coder.encode_ordinary(word))
        return known[word]

    return count


def _trees(keys: pa.Array, trees: list[tuple[CountTree, int]], key: str) -> pa.RecordBatch:
    blocks = pa.list_(pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.int64())]))
    return pa.record_batch([
        keys, pa.array([t.text() for t, _ in trees], pa.string()), pa.array([t.state() for t, _ in trees], blocks),
        pa.array([t.total for t, _ in trees], pa.int64()), pa.array([n for _, n in trees], pa.int64()),
    ], [key, "text", "blocks", "n_tokens", "n_encoded"])


def plant(df: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A tree for every text (null: empty), to be written as a table: ``key`` and the columns of TREE."""
    tokens = df.sparkSession.sparkContext.broadcast(read_ranks(ranks))  # one vocabulary: under 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokens.value)
        for batch in batches:
            texts = [value.as_py() or "" for value in batch.column(1)]
            yield _trees(batch.column(0), [(CountTree(t, count), len(t)) for t in texts], key)

    return df.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(
        run, f"`{key}` {df.schema[key].dataType.simpleString()}, {TREE}")


def edit(trees: DataFrame, edits: DataFrame, ranks: str, key: str = "doc_id") -> DataFrame:
    """``trees`` of :func:`plant` after ``edits`` (``key``, start, end, new); only the touched words are encoded.

    Places are characters of the text as stored, ``end`` exclusive; beyond the text they mean its end. A null
    ``new`` is empty. An edit without a place, or that ends before it starts, does nothing. Of edits that overlap,
    the first counts, and equal ones count once. Trees without edits stay as they are."""
    tokens = trees.sparkSession.sparkContext.broadcast(read_ranks(ranks))  # one vocabulary: under 1 MB
    asked = edits.where("start >= 0 and end >= start").groupBy(key).agg(F.sort_array(F.collect_set(F.struct(
        F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"),
        F.coalesce("new", F.lit("")).alias("new")))).alias("_edits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokens.value)
        for batch in batches:
            touched = batch.column("_edits").is_valid()
            still = batch.filter(pc.invert(touched)).drop_columns(["_edits"])
            yield still.set_column(4, "n_encoded", pa.array([0] * still.num_rows, pa.int64()))
            changed, out = batch.filter(touched), []
            for text, blocks, wanted in zip(*(changed.column(c) for c in ("text", "blocks", "_edits"))):
                text, reached, valid = text.as_py(), 0, []
                for e in wanted.as_py():
                    if e["start"] >= reached:
                        valid.append(e)
                        reached = e["end"]
                tree = CountTree(text, count, blocks.as_py())
                for e in reversed(valid):
                    tree.replace(min(e["start"], len(text)), min(e["end"], len(text)), e["new"])
                out.append((tree, tree.encoded))
            yield _trees(changed.column(0), out, key)

    columns = [key, "text", "blocks", "n_tokens", "n_encoded"]
    return trees.select(*columns).join(asked, key, "left").mapInArrow(
        run, f"`{key}` {trees.schema[key].dataType.simpleString()}, {TREE}")


def recount(df: DataFrame, pattern: str, replacement: str, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts of every text before and after each match of ``pattern`` gives way to ``replacement``.

    Returns ``key``, n_tokens, n_edits and n_tokens_after. A null text is empty
    and has no tokens.
    """
    tokens = df.sparkSession.sparkContext.broadcast(read_ranks(ranks))  # one vocabulary: under 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, edited = _counter(tokens.value), regex.compile(pattern)
        for batch in batches:
            out = []
            for value in batch.column(1):
                whole = value.as_py() or ""
                tree = CountTree(whole, count)
                before, found = tree.total, [m.span() for m in edited.finditer(whole)]
                for start, end in reversed(found):
                    tree.replace(start, end, replacement)
                out.append((before, len(found), tree.total))
            columns = [pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 3
            yield pa.record_batch([batch.column(0), *columns], [key, "n_tokens", "n_edits", "n_tokens_after"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, n_edits long, n_tokens_after long")


def masked_token_counts(spark: SparkSession, base_dir: str, ranks: str | None = None) -> DataFrame:
    """Token counts of every document as it is, and with addresses and long numbers masked."""
    configure(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return recount(docs, MASKED, "[MASKED]", ranks or default_ranks())
