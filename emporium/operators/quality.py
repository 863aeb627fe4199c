"""Row expectations: keep rows that pass every named rule, quarantine the rest.

A rule is a SQL predicate; a NULL result fails. Kept and quarantined rows
partition the input exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str]

VALID_ORDER_ID: Rule = ("valid_order_id", "order_id IS NOT NULL")
VALID_REVIEW_ID: Rule = ("valid_review_id", "review_id IS NOT NULL")
VALID_PRODUCT_ID: Rule = ("valid_product_id", "product_id IS NOT NULL")
VALID_ZIP_CODE: Rule = ("valid_zip_code", "geolocation_zip_code_prefix IS NOT NULL")

# The not-NULL rules of each feed, in the order their names are reported.
FEED_RULES: dict[str, tuple[Rule, ...]] = {
    "order_feed": (VALID_ORDER_ID,),
    "order_item_feed": (VALID_ORDER_ID,),
    "payment_feed": (VALID_ORDER_ID,),
    "review_feed": (VALID_ORDER_ID, VALID_REVIEW_ID),
    "product_feed": (VALID_PRODUCT_ID,),
    "geo_feed": (VALID_ZIP_CODE,),
}


def passes(rule: Rule) -> Column:
    """True only when the rule's predicate is true (NULL fails)."""
    return F.coalesce(F.expr(rule[1]), F.lit(False))


def passes_all(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for rule in rules:
        cond = cond & passes(rule)
    return cond


def expect_all_or_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep only rows that pass every rule."""
    return df.where(passes_all(rules))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules a row fails, in rule order."""
    return F.array_compact(F.array(*[F.when(~passes(r), F.lit(r[0])) for r in rules]))


def record_json(columns: Sequence[str]) -> Column:
    """The row's columns as a compact JSON object in column order, NULLs omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def split_quarantine(df: DataFrame, rules: Sequence[Rule],
                     business_columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined rows). Quarantined rows carry ``src_file``,
    ``landed_at``, the record as JSON and the names of the failed rules."""
    kept = df.where(passes_all(rules))
    flagged = df.where(~passes_all(rules)).select(
        F.col("src_file"), F.col("landed_at"),
        record_json(business_columns).alias("record"),
        failed_rules(rules).alias("failed_rules"),
    )
    return kept, flagged


def load_alerts(df: DataFrame, rules: Sequence[Rule], threshold: float = 0.1) -> DataFrame:
    """Per landed file: rows, rows failing any rule, their share, and whether
    the share is strictly above ``threshold``."""
    out = df.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~passes_all(rules)).alias("invalid"),
    )
    share = (F.col("invalid") / F.col("rows")).cast("double")
    return out.select(
        "src_file", "rows", "invalid", share.alias("invalid_share"),
        (share > F.lit(threshold)).alias("alert"),
    )
