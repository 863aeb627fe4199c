"""Byte-level BPE encoding and decoding with DuckDB, one database per task.

A text is split into words by the tokenizer's pattern, and each different word
of a task is encoded once, by a recursive query: rows of (word, position, token)
are joined with the merge table, and each word's pair of least rank is
contracted, leftmost first, until no pair is left. Decoding joins token rows
with the vocabulary and puts the bytes together in order.

Null and empty texts have no tokens. Special tokens are treated as plain text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator, Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import configure

SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
WORDS_KEPT = 1_000_000  # encoded words a task remembers before it starts over
TEXT_PER_STEP = 4 << 20
ROWS_PER_QUERY = 1 << 20  # bytes to encode or tokens to decode at once, which bounds the database's memory
PAIR = 1 << 20  # two token ids as one number: first * PAIR + second

# A place is a word's number, times 2^32, plus the byte's number in the word, so that
# one order serves all words. One step contracts every occurrence of a word's least
# pair; of pairs that overlap, as in a run of one token, every other one from the left.
# That equals contracting one at a time: a merge never opens a pair of lower rank, since
# that pair's own bytes would have merged before. A token is swallowed when an
# odd number of least pairs in a row end just before it; a word's last token starts
# no pair, so no row reaches into the next word. A word leaves the recursion, marked
# as done, when none of its pairs is in the merge table.
ENCODE = f"""
WITH RECURSIVE step(place, token, done) AS (
    SELECT place, token, false FROM start
  UNION ALL (
    WITH pairs AS MATERIALIZED (
        SELECT place, token, nth, merged FROM (
            SELECT place, token, row_number() OVER places AS nth,
                   CASE WHEN lead(place) OVER places >> 32 = place >> 32
                        THEN token * {PAIR}::BIGINT + lead(token) OVER places END AS pair
            FROM step WHERE NOT done WINDOW places AS (ORDER BY place)
        ) LEFT JOIN merges USING (pair)
    )
    SELECT place, CASE WHEN merged = least THEN merged ELSE token END, least IS NULL
    FROM (
        SELECT *, max(CASE WHEN merged = least THEN 0 ELSE nth END) OVER (
                      ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS other
        FROM pairs JOIN (SELECT place >> 32 AS word, min(merged) AS least FROM pairs GROUP BY word) AS words
             ON word = place >> 32
    )
    WHERE (nth - 1 - coalesce(other, 0)) % 2 = 0
  )
)
SELECT place >> 32 AS word, token FROM step WHERE done ORDER BY place
"""

# Pieces hold one character per byte, 256 above it, so that any bytes are text.
DECODE = """
SELECT doc, string_agg(piece, '' ORDER BY place) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY doc
"""


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a .tiktoken file by rank, which is their id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranks[i] for i in range(len(ranks))]


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class BytePairs:
    """Encodes and decodes texts with the tokens of one vocabulary."""

    def __init__(self, tokens: Sequence[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        merges = [(ids[t[:cut]] * PAIR + ids[t[cut:]], i) for i, t in enumerate(tokens)
                  for cut in range(1, len(t)) if t[:cut] in ids and t[cut:] in ids]
        self.bytes = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self._table("merges", pair=[m[0] for m in merges], merged=[m[1] for m in merges])
        self._table("vocabulary", token=range(len(tokens)), piece=["".join(chr(256 + b) for b in t) for t in tokens])

    def _table(self, name: str, **columns: Sequence) -> None:
        given = pa.table({c: pa.array(v, pa.string() if c == "piece" else pa.int64()) for c, v in columns.items()})
        self.db.register("given", given)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` and remember their ids, each as 32 bits, low byte first."""
        raw = [w.encode() for w in words]
        lengths = np.array([len(r) for r in raw])
        word = np.repeat(np.arange(len(raw)), lengths)
        at = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        token = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        self.db.register("start", pa.table({"place": (word << 32) + at, "token": token}))
        found = self.db.execute(ENCODE).fetchnumpy()
        self.db.unregister("start")
        ids = found["token"].astype("<u4").tobytes()
        ends = 4 * np.searchsorted(found["word"], np.arange(len(raw)), "right")
        start = 0
        for w, end in zip(words, ends.tolist()):
            self.known[w] = ids[start:end]
            start = end

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, each id as 32 bits, low byte first."""
        split = [SPLIT.findall(text) for text in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        sizes = np.cumsum([len(w.encode()) for w in new]) // ROWS_PER_QUERY
        for part in np.unique(sizes):
            self._learn(new[np.searchsorted(sizes, part):np.searchsorted(sizes, part, "right")])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: Sequence[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        lengths = np.array([len(i) // 4 for i in ids], np.int64)
        doc = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
        token = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        out = [b""] * len(ids)
        for start in range(0, len(doc), ROWS_PER_QUERY):
            rows = slice(start, start + ROWS_PER_QUERY)
            self.db.register("tokens", pa.table({"doc": doc[rows], "place": np.arange(len(doc[rows])), "token": token[rows]}))
            for i, text in self.db.execute(DECODE).fetchall():
                out[i] += text.encode("utf-16-le")[::2]
            self.db.unregister("tokens")
        return out


_OPEN: dict[str, BytePairs] = {}


def _coder(tokens: Sequence[bytes]) -> BytePairs:
    """This worker's coder: built once, kept for later tasks."""
    key = hashlib.sha256(b"\0".join(tokens)).hexdigest()
    if key not in _OPEN:
        _OPEN.clear()
        _OPEN[key] = BytePairs(tokens)
    return _OPEN[key]


def steps(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Stretches (from, to) of a batch with about TEXT_PER_STEP bytes of text each."""
    start = size = 0
    for i, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if size and size + length > TEXT_PER_STEP:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def encode(df: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", check: bool = False) -> DataFrame:
    """``key``, n_tokens and tokens (array of ids) of every text, by the vocabulary file ``ranks``.

    With ``check``, the ids are decoded again and their digests returned instead
    of them: ids_sha256 (of the ids, 32 bits each, low byte first) and
    decoded_sha256 (of the decoded bytes).
    """
    tokens = df.sparkSession.sparkContext.broadcast(read_ranks(ranks))  # one vocabulary: under 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokens.value)
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for start, end in steps(texts):
                ids = coder.encode([t or "" for t in texts[start:end].to_pylist()])
                counts = pa.array([len(i) // 4 for i in ids], pa.int64())
                if check:
                    digests = [[hashlib.sha256(x).hexdigest() for x in xs] for xs in (ids, coder.decode(ids))]
                    rest = {"ids_sha256": pa.array(digests[0]), "decoded_sha256": pa.array(digests[1])}
                else:
                    offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
                    rest = {"tokens": pa.ListArray.from_arrays(
                        pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32)))}
                yield pa.RecordBatch.from_pydict({key: keys[start:end], "n_tokens": counts, **rest})

    out = "ids_sha256 string, decoded_sha256 string" if check else "tokens array<int>"
    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(run, f"`{key}` {kind}, n_tokens long, {out}")


def encoded_documents(spark: SparkSession, base_dir: str, ranks: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to.

    ``ranks`` defaults to the English byte vocabulary in the folder TOKENIZER_DIR.
    """
    configure(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return encode(docs, ranks or default_ranks(), check=True)
