"""Typed reading, misfit rescue and hash keys on hand-made values."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from emporium.feeds import ORDER_ITEMS
from emporium.functions.keys import zip_key
from emporium.functions.typed import as_decimal, as_int, as_timestamp, to_bronze

D = decimal.Decimal


def one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_int_reading(spark):
    assert one(spark, as_int, [" 12 ", "-3", "1.0", "x", "", "   ", None, "99999999999"]) == \
        [12, -3, None, None, None, None, None, None]


def test_decimal_reading_rounds_half_up(spark):
    assert one(spark, as_decimal, ["1.005", "-1.005", "12,50", "$12.50", "n/a", "7", " 3.1 "]) == \
        [D("1.01"), D("-1.01"), None, None, None, D("7.00"), D("3.10")]


def test_timestamp_reading(spark):
    got = one(spark, as_timestamp, ["2018-01-02 03:04:05", "2018-01-02T03:04:05Z",
                                    "2018-01-02T03:04:05", "2018-13-02 03:04:05",
                                    "02/01/2018 03:04", "2018-02-30 00:00:00"])
    assert got == [dt.datetime(2018, 1, 2, 3, 4, 5)] * 3 + [None, None, None]


def test_bronze_rescues_misfits_in_column_order(spark):
    # Made-up landed records with misfit values.
    rows = [("o1", "1.0", "p", "s", "2018-01-01 00:00:00", "n/a", "12,50", "f.csv", dt.datetime(2018, 1, 2)),
            ("o2", "2", "p", "s", "", "1.5", None, "f.csv", dt.datetime(2018, 1, 2))]
    schema = ", ".join(f"{c} string" for c in ORDER_ITEMS.names) + ", src_file string, landed_at timestamp"
    out = to_bronze(spark.createDataFrame(rows, schema), ORDER_ITEMS).collect()
    assert out[0]["_rescued_data"] == '{"order_item_id":"1.0","price":"n/a","freight_value":"12,50"}'
    assert out[0]["order_item_id"] is None and out[0]["price"] is None
    assert out[1]["_rescued_data"] is None and out[1]["price"] == D("1.50")
    assert out[1]["_source_file"] == "f.csv" and out[1]["ingest_time"] == dt.datetime(2018, 1, 2)


def test_zip_keys_keep_leading_zeros(spark):
    assert one(spark, zip_key, ["01001", "1001"]) == [5805837654845598891, 8691845747846781428]
