"""Merges: one-run operators by hand, and the closed-form state equal to
replaying every run through them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import normalized, spark_rows
from emporium.operators.merge import DuplicateSourceKey, scd2_merge, upsert
from emporium.plans.merged import day_grained_history, merged_upsert_state, run_sources

T = [dt.datetime(2018, 1, d, 2, 0) for d in (1, 2, 3, 4)]

# Made-up order rows over four landings: updates, a NULL key, repeats and
# conflicting rows within one landing.
ORDERS = [
    ("o2", "c2", "created", T[0]), ("o1", "c1", "created", T[0]),
    ("o1", "c9", "approved", T[1]), ("o3", "c3", None, T[1]), ("o3", "c3", "shipped", T[1]),
    (None, "cx", "created", T[2]), ("o2", "c2", "delivered", T[2]),
    ("o4", "c4", "created", T[3]), ("o1", "c1", None, T[3]),
]
SCHEMA = "order_id string, customer_id string, order_status string, ingest_time timestamp"


def replay(spark, rows):
    target = spark.createDataFrame(
        [], "order_sk bigint, order_id string, customer_id string, order_status string")
    src = run_sources(spark.createDataFrame(rows, SCHEMA).where("order_id IS NOT NULL"), ["order_id"])
    for t in T:
        run = src.where(F.col("ingest_time") == F.lit(t)).drop("ingest_time")
        target = upsert(target, run, ["order_id"], ["order_status"], sk="order_sk").checkpoint()
    return target


def test_upsert_replay_equals_closed_form(spark):
    want = replay(spark, ORDERS)
    got = merged_upsert_state(spark.createDataFrame(ORDERS, SCHEMA).where("order_id IS NOT NULL"),
                              ["order_id"], ["order_id", "customer_id", "order_status"],
                              ["order_status"], "order_sk")
    assert normalized(spark_rows(got)) == normalized(spark_rows(want))
    rows = {r.order_id: r for r in got.collect()}
    assert rows["o1"].customer_id == "c1" and rows["o1"].order_status is None
    assert [rows[k].order_sk for k in ("o1", "o2", "o3", "o4")] == [1, 2, 3, 4]
    assert rows["o3"].order_status == "shipped"


def test_upsert_null_key_inserts_and_duplicates_fail(spark):
    target = spark.createDataFrame([(1, "a", "x")], "sk bigint, k string, v string")
    source = spark.createDataFrame([(None, "n"), ("a", None), ("b", "y")], "k string, v string")
    out = sorted(spark_rows(upsert(target, source, ["k"], ["v"], sk="sk")), key=lambda r: r[0])
    # New rows are numbered in key order, NULL first (Spark's ascending order).
    assert out == [(1, "a", None), (2, None, "n"), (3, "b", "y")]
    with pytest.raises(DuplicateSourceKey):
        upsert(target, spark.createDataFrame([("a", "1"), ("a", "2")], "k string, v string"),
               ["k"], ["v"], sk="sk")


def test_scd2_merge_closes_and_opens_in_one_run(spark):
    cols = ("seller_sk bigint, seller_id string, seller_city string, start_date date, "
            "end_date date, is_current boolean")
    target = spark.createDataFrame([(1, "s1", "a", dt.date(2018, 1, 1), None, True)], cols)
    source = spark.createDataFrame([("s1", "b"), ("s2", None)], "seller_id string, seller_city string")
    out = scd2_merge(target, source, "seller_id", ["seller_city"], F.lit(dt.date(2018, 1, 5)), "seller_sk")
    got = sorted(spark_rows(out), key=lambda r: r[0])
    assert got == [
        (1, "s1", "a", dt.date(2018, 1, 1), dt.date(2018, 1, 5), False),
        (2, "s1", "b", dt.date(2018, 1, 5), None, True),
        (3, "s2", None, dt.date(2018, 1, 5), None, True),
    ]


def test_day_grained_history_equals_replay(spark):
    # Made-up seller rows: a city change, a zip-only change, a NULL city.
    rows = [("s1", "z1", "a", T[0]), ("s2", "z2", "b", T[0]), ("s1", "z9", "a", T[1]),
            ("s1", "z9", "c", T[2]), ("s2", "z2", None, T[3]), ("s3", "z3", "d", T[3])]
    schema = "seller_id string, seller_zip_code_prefix string, seller_city string, ingest_time timestamp"
    feed = spark.createDataFrame(rows, schema)
    lookup = spark.createDataFrame([("z1",)], "_zip string").select(
        "_zip", F.xxhash64("_zip").alias("geolocation_sk"))
    got = day_grained_history(feed, "seller_id", ["seller_id", "seller_zip_code_prefix", "seller_city"],
                              ["seller_city"], lookup, "seller_zip_code_prefix", "seller_sk")
    cols = ("seller_sk bigint, seller_id string, seller_zip_code_prefix string, seller_city string, "
            "geolocation_sk bigint, start_date date, end_date date, is_current boolean")
    target = spark.createDataFrame([], cols)
    for t in T:
        run = feed.where(F.col("ingest_time") == F.lit(t)).drop("ingest_time")
        run = run.join(lookup, run.seller_zip_code_prefix == lookup._zip, "left").drop("_zip")
        target = scd2_merge(target, run, "seller_id", ["seller_city"], F.lit(t.date()),
                            "seller_sk").checkpoint()
    assert normalized(spark_rows(got)) == normalized(spark_rows(target))
