"""Allow or block web addresses by site rules, and by how sites link where no rule fits.

Rules name a host and the start of a path. Hosts whose pages the rules allow
are trusted seeds, hosts whose pages they block are distrusted seeds. Trust
flows along links (personalised PageRank from the trusted seeds); distrust
flows against them, since a site that links to blocked sites is suspect. A page
without a rule is blocked when its host gathers clearly more distrust than
trust.

The graph has one edge per pair of hosts, counted before it is joined, so a
host that holds a third of all pages weighs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import configure, ensure_checkpoint_dir

DAMPING = 0.85
STEPS = 12     # at least; more are taken while they reach new hosts
CUT_EVERY = 4  # steps between checkpoints, which keep the plan short
DIGITS = 12    # significant digits kept of a score, so that the order of sums doesn't show
BLOCK_RATIO = 2.0

#: (allow or block, host, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_LINK = r"""(?i)(?:href|src|action)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]++)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    A rule fits its host and every subdomain if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def host_links(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """Weighted edges (src, dst, weight) between different hosts.

    Absolute links in the pages, counted, and one edge each way between a host
    and the domain above it, down to two labels: sites of one owner vouch for
    each other even where pages hold relative links only.
    """
    named = pages.where(F.col(host) != "").select(F.col(host).alias("src"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.coalesce(F.col(html), F.lit("")), F.lit(_LINK), F.lit(1)))).alias("dst"))
    links = named.withColumn("dst", F.translate("dst", _UPPER, _LOWER)).where("src <> dst").groupBy("src", "dst").agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    labels = F.split("src", r"\.")
    above = pages.where(F.col(host) != "").select(F.col(host).alias("src")).distinct().select(
        F.explode(F.transform(F.sequence(F.lit(0), F.greatest(F.size(labels) - 2, F.lit(0))), lambda i: F.struct(
            F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("src"),
            F.array_join(F.slice(labels, i + 2, F.size(labels)), ".").alias("dst")))).alias("edge")
    ).select("edge.*").where(F.instr("dst", ".") > 0).distinct()
    both = above.unionByName(above.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return links.unionByName(both.withColumn("weight", F.lit(1.0))).groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of every host reached: (host, trust, distrust).

    ``seeds`` has kind (trust or distrust), host and seed. Both kinds take their
    steps in one join: distrust simply uses the edges turned round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    turned = edges.select(F.col("dst").alias("host"), F.col("src").alias("to"), "weight", F.lit("distrust").alias("kind"))
    flows = edges.select(F.col("src").alias("host"), F.col("dst").alias("to"), "weight", F.lit("trust").alias("kind")
                         ).unionByName(turned)
    out = flows.groupBy("kind", "host").agg(F.sum("weight").alias("out"))
    flows = flows.join(out, ["kind", "host"]).select(
        "kind", "host", "to", (DAMPING * F.col("weight") / F.col("out")).alias("share")).checkpoint()
    start = seeds.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("score")).checkpoint()
    scale = F.pow(F.lit(10.0), DIGITS - 1 - F.floor(F.log10("score")))
    scores, step, reached, before = start, 0, 0, -1
    while step < STEPS or reached > before:
        for _ in range(CUT_EVERY):
            moved = scores.join(flows, ["kind", "host"]).select(
                "kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"))
            scores = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score")).withColumn(
                "score", F.round(F.col("score") * scale) / scale)
        scores = scores.checkpoint()
        step, before, reached = step + CUT_EVERY, reached, scores.count()
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with host, path, rule, verdict, trust and distrust.

    A page without a rule is allowed unless its host's distrust exceeds
    BLOCK_RATIO times its trust; hosts that no seed reaches have neither.
    """
    fresh = ("host", "path", "rule", "verdict", "trust", "distrust")
    pages = pages.drop(*[c for c in fresh if c in pages.columns])
    host, path = host_and_path(F.col(url))
    named = pages.withColumns({"host": host, "path": path}).withColumn(
        "_fits", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("_fits.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = named.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = seeds.select("host", F.explode(F.array(*[F.struct(
        F.lit(kind).alias("kind"), F.col(kind).alias("seed")) for kind in ("trust", "distrust")])).alias("s")
    ).select("host", "s.*").where("seed > 0")
    scores = spread(host_links(named, html=html), seeds)
    judged = named.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_links = F.when(F.col("distrust") > BLOCK_RATIO * F.col("trust"), "block").otherwise("allow")
    return judged.select(*pages.columns, "host", "path", F.col("_fits.rule").alias("rule"),
                         F.coalesce("_fits.verdict", by_links).alias("verdict"), "trust", "distrust")


def site_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict, with its host's trust and distrust."""
    configure(spark)
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return judge_pages(pages).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
