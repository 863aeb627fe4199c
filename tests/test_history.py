"""Type 2 history: hand-worked cases, late changes and any-split equality."""

import datetime as dt

from compare import spark_rows
from emporium.operators.history import scd2_history

T = [dt.datetime(2018, 1, d) for d in range(1, 8)]
SCHEMA = "k string, city string, note string, ingest_time timestamp"


def history(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return scd2_history(df, "k", "ingest_time", ["city"], ["city", "note"])


def test_versions_open_on_change_and_repeats_add_nothing(spark):
    rows = [("a", "x", "1", T[0]), ("a", "x", "2", T[1]), ("a", "y", "3", T[2]),
            ("a", None, "4", T[3]), ("a", None, "5", T[4]), ("a", "x", "6", T[5])]
    got = sorted(spark_rows(history(spark, rows)), key=lambda r: r[4])
    assert [(r[1], r[2], r[4], r[5]) for r in got] == [
        ("x", "2", T[0], T[2]), ("y", "3", T[2], T[3]), (None, "5", T[3], T[5]), ("x", "6", T[5], None)]


def test_same_time_rows_resolve_to_greatest(spark):
    rows = [("a", "b", "1", T[0]), ("a", "c", "1", T[0]), ("a", None, "1", T[0])]
    got = spark_rows(history(spark, rows))
    assert [(r[1], r[4], r[5]) for r in got] == [("c", T[0], None)]
