"""Find and redact personal data in whole texts, inside the JVM.

Regular expressions propose spans, validators (Luhn for cards, mod 97 for
IBANs, value ranges for addresses, digit counts for phones) confirm them, and
words nearby raise or lower the score of what a pattern alone cannot settle.

Offsets count code points, ends exclusive. A null text counts as empty: no
spans. Extra columns pass through untouched; a column named like the result is
replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.arrays import let, running_sums
from emporium.session import configure

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
CONTEXT = 40  # characters before a candidate that may hold a telling word
KEEP = 0.5
CHUNK = 4096

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Detector:
    """One proposal pattern.

    ``certain`` spans stand once their validator passes. Others start from
    ``prior`` and need KEEP after context: a word of ``hints`` before the
    candidate adds 0.4, one of ``doubts`` takes 0.4 away.

    Only texts that hold the pattern ``sign`` are searched. Every match holds
    it, but few texts do, and it is found or ruled out at far less cost than a
    pattern that looks behind every character. Patterns that begin with a plain
    character need none.
    """

    name: str
    kind: str
    pattern: str
    sign: str = ""
    certain: bool = False
    prior: float = 0.0
    hints: str = ""
    doubts: str = r"\b(?:isbn|issn|sku|order|invoice|serial|version|tracking|checksum)\b"


# Quantifiers are possessive and starts are anchored to the start of a run, so
# a long run of letters or digits is read once, not once per start. \G lets an
# address begin right where the last one ended.
DETECTORS = (
    Detector("email", "email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             sign="@", certain=True),
    Detector("ip", "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", sign=r"[0-9]\.[0-9]++\.[0-9]", certain=True),
    Detector("card", "card", r"[0-9](?:[\x20-]?[0-9])++", certain=True),
    Detector("phone", "phone", r"\+[0-9][\x20().0-9-]+[0-9]", certain=True),
    # The open patterns above run on into a neighbouring number and then fail as
    # a whole. These fixed forms find the card or phone beside it.
    Detector("card_form", "card",
             r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
             sign=r"[0-9]{4}[\x20-]?[0-9]{4}", prior=0.6,
             hints=r"\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b"),
    Detector("phone_form", "phone",
             r"\+[0-9]{1,3}[\x20.-]?\([0-9]{2,4}\)[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])", prior=0.6),
    Detector("phone_local", "phone",
             r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
             sign=r"[0-9]{3}[\x20.-][0-9]{4}", prior=0.2,
             hints=r"\b(?:phone|tel|telephone|call|mobile|cell|fax|telefon|móvil)\b"),
    Detector("iban", "iban",
             r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
             sign=r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}", prior=0.9, hints=r"\biban\b"),
    Detector("ssn", "ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
             sign=r"[0-9]-[0-9]{2}-[0-9]", prior=0.3, hints=r"\b(?:ssn|social security)\b"),
    Detector("access_key", "secret", r"(?<![A-Za-z0-9])A(?:KIA|SIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
             sign=r"A[KS]IA", prior=0.9),
    Detector("password", "secret", r"(?i)(?<![a-z])(?:password|passwd|token|api_key|secret_key)\x20?[=:]\x20?[\"']?[^\s\"',;]{8,}+",
             sign=r"[DNYdny]\x20?[=:]", prior=0.8),
)


def _iban_passes(found: Column) -> Column:
    """Mod 97 over the IBAN with its first four characters moved to the end, letters as 10 to 35."""
    symbols = F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    bare = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4))

    def step(rest: Column, symbol: Column) -> Column:
        value = F.position(symbol, symbols) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), step) == 1


def _passes(detector: Detector, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if detector.kind == "ip":
        return found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if detector.kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if detector.kind == "phone":
        return F.length(digits).between(9, 15)
    if detector.kind == "iban":
        return _iban_passes(found)
    return F.lit(True)


def _score(detector: Detector, before: Column) -> Column:
    if detector.certain:
        return F.lit(1.0)
    words = F.lower(before)
    hint = F.when(words.rlike(detector.hints), 0.4).otherwise(0.0) if detector.hints else F.lit(0.0)
    return F.lit(detector.prior) + hint - F.when(words.rlike(detector.doubts), 0.4).otherwise(0.0)


def _matches(detector: Detector, text: Column) -> Column:
    searched = F.when(text.rlike(detector.sign), text).otherwise("") if detector.sign else text
    return F.regexp_extract_all(searched, F.lit(detector.pattern), F.lit(0))


def _spans(detector: Detector, found: Column, between: Column) -> Column:
    """The confirmed spans of one detector, from its matches and the text between them."""
    steps = F.transform(between, lambda gap, i: (
        F.length(gap) + F.when(i > 0, F.length(found[i - 1])).otherwise(0)).cast("bigint"))
    spans = let(running_sums(steps), lambda starts: F.transform(found, lambda text, i: F.struct(
        starts[i].alias("start"),
        F.lit(KINDS.index(detector.kind)).alias("order"),
        (starts[i] + F.length(text)).alias("end"),
        F.lit(detector.kind).alias("kind"),
        text.alias("text"),
        F.when(_passes(detector, text), _score(detector, F.right(between[i], F.lit(CONTEXT))))
        .otherwise(0.0).alias("score"),
        F.lit(detector.certain).alias("certain"),
    )))
    return F.filter(spans, lambda s: s["score"] >= KEEP)


def find_personal_data(df: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """``df`` with ``into``: an array of the spans of personal data in ``text``.

    Each span has start, end, kind, text, score and certain, sorted by start and
    then by kind in the order of KINDS. Spans that are certain never overlap
    others of their kind; a scored span that lies inside one of its kind is
    dropped. No text has a null array.
    """
    own = [F.col(f"`{c}`") for c in df.columns if c != into]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    matched = df.select(*own, F.struct(*[_matches(d, whole).alias(d.name) for d in DETECTORS]).alias(into))
    cut = matched.select(*own, F.struct(*[
        F.struct(F.col(into)[d.name].alias("found"), F.when(
            F.size(F.col(into)[d.name]) > 0, F.split(whole, d.pattern, -1)).alias("between")).alias(d.name)
        for d in DETECTORS]).alias(into))
    none = F.filter(_spans(DETECTORS[0], F.array(F.lit("")), F.array(F.lit(""))), lambda s: F.lit(False))
    spanned = cut.select(*own, F.struct(*[
        F.when(F.size(F.col(into)[d.name]["found"]) > 0,
               _spans(d, F.col(into)[d.name]["found"], F.col(into)[d.name]["between"]))
        .otherwise(none).alias(d.name) for d in DETECTORS]).alias(into))
    certain = F.concat(*[F.col(into)[d.name] for d in DETECTORS if d.certain])
    scored = F.concat(*[F.col(into)[d.name] for d in DETECTORS if not d.certain])
    added = let(certain, lambda held: F.filter(scored, lambda s: ~F.exists(held, lambda c: (
        c["kind"] == s["kind"]) & (c["start"] <= s["start"]) & (c["end"] >= s["end"]))))
    both = F.when(F.size(scored) > 0, F.concat(certain, added)).otherwise(certain)
    return spanned.select(*own, F.sort_array(both).alias(into))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, such as [EMAIL].

    Overlapping spans leave the placeholder of the first. Long texts are cut
    into chunks first, so that finding a span never scans the whole text.
    """
    def chunk_without(chunk: Column, i: Column) -> Column:
        low = i * CHUNK
        near = F.filter(spans, lambda s: (s["end"] > low) & (s["start"] < low + CHUNK))
        start = F.struct(low.cast("bigint").alias("at"), F.lit("").alias("out"))

        def step(done: Column, s: Column) -> Column:
            begin = F.greatest(s["start"], done["at"])
            kept = F.substring(chunk, (done["at"] - low + 1).cast("int"), (begin - done["at"]).cast("int"))
            mark = F.when(s["start"] >= done["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
            return F.struct(F.greatest(s["end"], done["at"]).alias("at"),
                            F.concat(done["out"], kept, mark).alias("out"))

        return F.aggregate(near, start, step, lambda done: F.concat(
            done["out"], F.substring(chunk, (done["at"] - low + 1).cast("int"), F.lit(CHUNK))))

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}+"), F.lit(0))
    return F.when(F.size(spans) > 0, F.array_join(F.transform(chunks, chunk_without), "")).otherwise(text)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document.

    One row per document: counts of the certain e-mail addresses, IP addresses,
    cards and phones, the SHA-256 of their list (``kind:start:end``, comma
    joined), the list of all spans in the same form, and each span's score.
    """
    configure(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal_data")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = F.filter("personal_data", lambda s: s["certain"])
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("bigint")
    return found.withColumn("certain", certain).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(F.col("certain")), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
        F.transform("personal_data", lambda s: s["score"]).alias("scores"),
    )
