"""Quality rules that compare a text's make-up with its language's, inside the JVM.

A text is described by two histograms: shares of character classes, and shares
of the language's most common short words among all words. The reference of a
language is the same pair of histograms summed over its trusted texts, those
that people marked as good, so that a corpus full of junk is not measured by
itself. A text fails when the Jensen-Shannon distance to its reference is too large, which
shouted, tabular or word-list pages show; texts below a minimum length are not
judged this way, as their histograms say little.

Repetition and length rules come first: too few words, or too large a share of
words inside five-word runs that the text repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.arrays import WORD, let
from emporium.session import configure, run_folder

RUN = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Guards: a histogram is compared only from this many characters or words on.
LEAST_CHARACTERS_COMPARED = 200
LEAST_WORDS_COMPARED = 50
MOST_CHARACTER_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.4

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for",
    "der", "die", "und", "von", "zu", "das", "mit", "den",
    "de", "la", "le", "et", "les", "des", "un", "une",
    "que", "el", "y", "los", "del", "se", "las", "por",
)


def _length_without(text: Column, keep: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{keep}]+", ""))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more, from hashes sorted with their positions."""
    last = F.size(windows) - 1
    repeated = F.filter(windows, lambda w, i: (
        F.when(i > 0, windows[i - 1]["hash"] == w["hash"]).otherwise(False)
        | F.when(i < last, windows[i + 1]["hash"] == w["hash"]).otherwise(False)))
    starts = F.sort_array(F.transform(repeated, lambda w: w["at"]))
    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(starts, none, lambda done, at: F.struct(
        (done["words"] + at + RUN - F.greatest(done["end"], at)).alias("words"), (at + RUN).alias("end")),
        lambda done: done["words"])


def describe(df: DataFrame, text: str = "text", into: str = "made_of") -> DataFrame:
    """``df`` with ``into``: word counts, repetition and the two histograms of ``text`` (null: empty)."""
    own = [F.col(f"`{c}`") for c in df.columns if c != into]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = df.select(*own, F.struct(
        F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
    ).alias(into))
    words = F.col(into)["words"]
    lines = F.transform(F.col(into)["lines"], lambda line: F.xxhash64(line))
    common = F.filter(F.transform(words, lambda w: F.lower(w)), lambda w: w.isin(*COMMON_WORDS))
    hashed = split.select(*own, F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("bigint"), lambda n, w: n + F.length(w)).alias("word_chars"),
        let(lines, lambda known: F.size(known) - F.size(F.array_distinct(known))).cast("bigint").alias("n_dup_lines"),
        F.when(F.size(words) >= RUN, F.transform(
            F.sequence(F.lit(0), F.size(words) - RUN), lambda i: F.xxhash64(*[words[i + k] for k in range(RUN)])))
        .alias("windows"),
        common.alias("common"),
    ).alias(into))
    made, windows = F.col(into), F.col(into)["windows"]
    ranked = hashed.select(*own, F.struct(
        *[made[c].alias(c) for c in ("n_words", "word_chars", "n_dup_lines", "common")],
        F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(F.transform(
            windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("windows"),
    ).alias(into))
    letters = [_length_without(whole, chars) for chars in (r"\p{Lu}", r"\p{N}", r"\s", r"\p{P}\p{S}")]
    counts = F.array(*[F.lit(word) for word in COMMON_WORDS])
    return ranked.select(*own, F.struct(
        *[made[c].alias(c) for c in ("n_words", "word_chars", "n_dup_lines")],
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.coalesce(_repeated_words(made["windows"]), F.lit(0)).cast("bigint").alias("n_repeat_words"),
        let(F.array(F.length(whole), *letters), lambda n: F.concat(
            F.array((n[0] - n[1] - n[2] - n[3] - n[4]).cast("double")),
            F.transform(F.slice(n, 2, 4), lambda x: x.cast("double")))).alias("characters"),
        let(F.transform(counts, lambda word: F.size(F.filter(made["common"], lambda w: w == word)).cast("double")),
            lambda known: F.concat(known, F.array((made["n_words"] - F.size(made["common"])).cast("double"))))
        .alias("vocabulary"),
    ).alias(into))


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Distance of two histograms from 0 (same shares) to 1 (nothing in common); null if either is empty."""
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda n, x: n + x)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    return let(F.struct(total(counts).alias("n"), total(reference).alias("m")), lambda t: F.when(
        (t["n"] > 0) & (t["m"] > 0), F.sqrt(F.greatest(F.lit(0.0), total(F.zip_with(
            counts, reference, lambda a, b: let(F.struct((a / t["n"]).alias("p"), (b / t["m"]).alias("q")), lambda s: (
                part(s["p"], (s["p"] + s["q"]) / 2) + part(s["q"], (s["p"] + s["q"]) / 2)) / 2)))))))


def references(described: DataFrame, language: str = "lang", made: str = "made_of") -> DataFrame:
    """The summed histograms of every language in trusted texts: one row each, null languages together."""
    sums = lambda name, size: F.array(*[F.sum(F.col(made)[name][i]) for i in range(size)]).alias(name)
    return described.groupBy(F.col(f"`{language}`").alias("language")).agg(
        sums("characters", 5), sums("vocabulary", len(COMMON_WORDS) + 1))


def judge(described: DataFrame, known: DataFrame, language: str = "lang", made: str = "made_of") -> DataFrame:
    """``described`` with both distances, ``base_failed`` and ``kept``.

    A language without a reference in ``known`` has null distances; only the rules on length and repetition apply."""
    known = known.select("language", F.col("characters").alias("_characters"), F.col("vocabulary").alias("_vocabulary"))
    joined = described.join(known, F.col(f"`{language}`").eqNullSafe(known["language"]), "left").drop("language")
    m = F.col(made)
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
    far = lambda distance, most: F.coalesce(F.col(distance) > most, F.lit(False))
    size = F.aggregate(m["characters"], F.lit(0.0), lambda n, x: n + x)
    return (joined
            .withColumn("character_distance", F.when(
                size >= LEAST_CHARACTERS_COMPARED, jensen_shannon(m["characters"], F.col("_characters"))))
            .withColumn("word_distance", F.when(
                m["n_words"] >= LEAST_WORDS_COMPARED, jensen_shannon(m["vocabulary"], F.col("_vocabulary"))))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~far("character_distance", MOST_CHARACTER_DISTANCE)
                        & ~far("word_distance", MOST_WORD_DISTANCE))
            .drop("_characters", "_vocabulary"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it.

    References come from the documents whose quality label is 1. Rows that share an id are judged one by one."""
    configure(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    at = run_folder(spark, "quality-rules")
    describe(docs).drop("text").write.parquet(at)
    described = spark.read.parquet(at)
    good = spark.read.parquet(f"{base_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return judge(described, references(described.join(good, "doc_id", "left_semi"))).select(
        "doc_id", *[F.col("made_of")[c].alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "character_distance", "word_distance")
