"""Score how toxic a text is with a weighted lexicon, matched by Aho-Corasick.

Texts are folded first: capitals, accents, look-alike letters of other scripts and
digits that stand for letters all become plain a to z. The lexicon holds whole
words and word beginnings, each weighted by how much oftener it occurs in texts
labelled toxic, less the doubt that a small count leaves. Phrases that hold a
lexicon word but occur in harmless texts are exceptions: what they cover doesn't
count. A text's weights are added up, divided by the root of its length, and
turned into a probability by a curve fitted on labelled texts that the lexicon
was not learned from.

Null and wordless texts match nothing and get the score of such texts.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import configure, run_folder

THRESHOLD = 0.7
#: About how many labelled texts the lexicon and the curve are learned from, chosen by a hash of their key.
MOST_LABELLED = 20_000
MOST_ENTRIES = 5_000
LEAST_WEIGHT = 1.5
BEGINNINGS = range(4, 8)
#: An exception occurs in at least so many harmless texts, and hardly oftener in toxic ones.
EXCEPTION_TEXTS, EXCEPTION_WEIGHT = 3, 1.0
EXTRA_WORDS = 20

# Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = dict(zip("авекмнорстухѕіјԁӏαβεικνορτυχι", "abekmhopctyxsijdlabeiknoptuxi")) | dict(zip("0134578@$", "oieastbas"))
INVISIBLE = re.compile(r"[\u00AD\u0300-\u036F\u200B-\u200F\u2060\uFEFF]")
NUMBER = re.compile(r"(?<![^\W_])[0-9@$]+(?![^\W_])")


def _letter(char: str) -> str:
    """The plain letter that a character stands for, itself if it is a letter without one, or a space."""
    char = char.lower()[:1]
    char = LOOKALIKES.get(char, unicodedata.normalize("NFKD", char)[0])
    char = LOOKALIKES.get(char, char)
    return char if char.isalpha() else " "


#: Latin, Greek, Cyrillic, punctuation and full-width forms; other characters stand for themselves.
LETTERS = {code: _letter(chr(code)) for stretch in (range(0x530), range(0x1E00, 0x2070), range(0x3000, 0x3003), range(0xFF00, 0xFF60))
           for code in stretch}


def fold(text: str | None) -> list[str]:
    """The words of a text in plain letters; numbers are left out."""
    if not text:
        return []
    if not text.isascii():
        text = INVISIBLE.sub("", unicodedata.normalize("NFC", text))
    return NUMBER.sub(" ", text).translate(LETTERS).split()


def _entries(words: Iterable[str]) -> set[str]:
    """The lexicon entries that would match some of ``words``: " word " or " beginning"."""
    out = set()
    for word in set(words):
        out.add(f" {word} ")
        out.update(f" {word[:n]}" for n in BEGINNINGS if n < len(word))
    return out


class Lexicon:
    """Weighted entries and exceptions in one automaton."""

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str] = ()):
        self.found = ahocorasick.Automaton()
        for entry, weight in weights.items():
            self.found.add_word(entry, (len(entry), weight))
        for phrase in exceptions:
            self.found.add_word(phrase, (len(phrase), None))
        self.found.make_automaton()

    def matches(self, line: str) -> dict[int, float]:
        """The weight at the place of each matching word outside exceptions. A word's longest entry counts."""
        hits, covered = {}, []
        if self.found.kind != ahocorasick.AHOCORASICK:
            return hits
        for end, (length, weight) in self.found.iter(line):
            start = end - length + 1
            if weight is None:
                covered.append((start, end))
            else:
                hits[start] = weight
        if not covered:
            return hits
        covered.sort(reverse=True)
        reach, out = 0, {}
        for at in sorted(hits):
            while covered and covered[-1][0] <= at:
                reach = max(reach, covered.pop()[1])
            if at >= reach:
                out[at] = hits[at]
        return out

    def value(self, words: list[str]) -> float:
        """The weights in a text over the root of its length."""
        return sum(self.matches(f" {' '.join(words)} ").values()) / (len(words) + EXTRA_WORDS) ** 0.5

    def phrases(self, words: list[str]) -> set[str]:
        """Every matching word together with the word before or after it."""
        line, out = f" {' '.join(words)} ", set()
        for at in self.matches(line):
            end = line.index(" ", at + 1)
            if at:
                out.add(line[line.rindex(" ", 0, at):end + 1])
            if end + 1 < len(line):
                out.add(line[at:line.index(" ", end + 1) + 1])
        return out


def remainder(key: Column) -> Column:
    """0 to 2 by the CRC-32 of the key as text: 0 for the lexicon, 2 for the curve; 1 marks texts that nothing is learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 3


def _counts(sample: DataFrame, of: Callable[[list[str]], set[str]]) -> DataFrame:
    """entry, clean and toxic: in how many different texts of each label ``of`` finds an entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[int(label)].update(of(fold(text)))
        for label, counts in enumerate(held):
            yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64()),
                                   pa.array([label] * len(counts), pa.int32())], ["entry", "n", "label"])

    texts = sample.select("text", "label").distinct()
    return texts.mapInArrow(run, "entry string, n long, label int").groupBy("entry").agg(
        *[F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(name) for label, name in enumerate(("clean", "toxic"))])


def _log_odds(counts: DataFrame, toxic: int, clean: int) -> Column:
    """How much oftener an entry occurs in toxic texts than in harmless ones, as a logarithm."""
    return F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """The lexicon of a labelled sample (text, label 0 or 1). It has at most MOST_ENTRIES entries and as many exceptions."""
    sizes = {r.label: r["count"] for r in sample.select("text", "label").distinct().groupBy("label").count().collect()}
    totals = sizes.get(1, 0), sizes.get(0, 0)
    counts = _counts(sample, _entries)
    doubt = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    weighed = counts.withColumn("weight", _log_odds(counts, *totals) - 2 * doubt)
    best = weighed.where(F.col("weight") >= LEAST_WEIGHT).orderBy(F.desc("weight"), "entry").limit(MOST_ENTRIES).collect()
    weights = {r.entry: r.weight for r in best}
    if not weights:
        return Lexicon({})
    words = Lexicon(weights)
    around = _counts(sample, words.phrases)
    harmless = around.where((F.col("clean") >= EXCEPTION_TEXTS) & (_log_odds(around, *totals) < EXCEPTION_WEIGHT))
    return Lexicon(weights, [r.entry for r in harmless.orderBy(F.desc("clean"), "entry").limit(MOST_ENTRIES).collect()])


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and slope of the logistic curve that fits labels ``y``, kept from growing without end."""
    rows, curve = np.stack([np.ones(len(x)), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        step = np.linalg.solve((rows.T * (p * (1 - p))) @ rows + 0.01 * np.eye(2), rows.T @ (y - p) - 0.01 * curve)
        curve += step
        if np.abs(step).max() < 1e-9:
            break
    return curve


def _per_text(texts: DataFrame, value: Callable[[list[str]], float], name: str, keep: list[str]) -> DataFrame:
    """``keep`` and ``name``: a number for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = pa.array([value(fold(text)) for text in batch.column(len(keep)).to_pylist()], pa.float64())
            yield pa.record_batch([*batch.columns[:len(keep)], numbers], [*keep, name])

    kinds = "".join(f"`{c}` {texts.schema[c].dataType.simpleString()}, " for c in keep)
    return texts.select(*keep, "text").mapInArrow(run, f"{kinds}{name} double")


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """text, label and fold (0 or 2) of about MOST_LABELLED texts with one known label that may be learned from.

    A key that repeats among the texts is learned once, with its least text.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label")).where(
        F.col("label").isin(0.0, 1.0) & (remainder(F.col("_key")) != 1)).groupBy("_key").agg(
        F.min("label").alias("label"), F.max("label").alias("_most")).where("label = _most").drop("_most")
    share = min(1.0, MOST_LABELLED / max(known.count(), 1))
    some = known.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(some, "_key").groupBy("_key", "label").agg(
        F.min("text").alias("text")).select("text", F.col("label").cast("int").alias("label"), remainder(F.col("_key")).alias("fold"))


def score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """``key`` and score, from 0 to 1, of every text of ``docs``; higher: label 1 is likelier.

    With labels of one kind only, every text gets their share of label 1, or 0 without labels.
    """
    spark = docs.sparkSession
    at = run_folder(spark, "toxicity")
    labelled_sample(docs, labels, key, text, label).write.parquet(at)
    sample = spark.read.parquet(at)
    lexicon = learn_lexicon(sample.where("fold = 0"))
    seen = _per_text(sample.where("fold = 2"), lexicon.value, "value", ["label"]).toPandas()
    curve = _fit_curve(seen["value"].to_numpy(), seen["label"].to_numpy(float)) if seen["label"].nunique() == 2 else None
    if curve is None:
        return docs.select(key, F.lit(float(seen["label"].mean()) if len(seen) else 0.0).alias("score"))
    sent = spark.sparkContext.broadcast(lexicon)
    chance = lambda words: 1 / (1 + np.exp(-(curve[0] + curve[1] * sent.value.value(words))))
    return _per_text(docs.select(key, F.col(text).alias("text")), chance, "score", [key])


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out from learning."""
    configure(spark)
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score(docs.select("doc_id", "text"), labels).select(
        "doc_id", (remainder(F.col("doc_id")) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
