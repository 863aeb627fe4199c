"""Inventory, audit, NULL profile and previews return the values that a plain count gives."""

import datetime as dt
import os

import duckdb

from compare import FEED_TABLES, normalized, spark_rows
from emporium import feeds
from emporium.plans import bronze, gold, monitoring

# Made-up sellers: a quoted comma, an empty field, and a file without records.
FILES = {"a.csv": 'a,01001,"sao paulo, centro",SP\nb,,rio,RJ\n', "b.csv": "c,30000,santos,SP\n", "c.csv": ""}


def land_sellers(root):
    folder = root / feeds.SELLERS.folder
    folder.mkdir(parents=True)
    for day, (name, body) in enumerate(FILES.items(), 1):
        (folder / name).write_text(",".join(feeds.SELLERS.names) + "\n" + body)
        landed = dt.datetime(2018, 1, day, tzinfo=dt.timezone.utc).timestamp()
        os.utime(folder / name, (landed, landed))
    return folder


def test_inventory_lists_every_file_once(spark, tmp_path):
    folder = land_sellers(tmp_path)
    got = bronze.landing_inventory(spark, str(tmp_path), (feeds.SELLERS,))
    want = [("seller_feed", f"sellers/{name}", dt.datetime(2018, 1, day), body.count("\n"), (folder / name).stat().st_size)
            for day, (name, body) in enumerate(FILES.items(), 1)]
    assert normalized(spark_rows(got)) == normalized(want)


def test_audit_counts_rows_and_rescued_text_per_file(spark, tmp_path):
    folder = tmp_path / "landing" / feeds.PAYMENTS.folder
    folder.mkdir(parents=True)
    # Made-up payments; one has a word where a number belongs.
    (folder / "a.csv").write_text(",".join(feeds.PAYMENTS.names) + "\no1,1,card,1,5.00\no2,one,card,1,5.00\n")
    (folder / "b.csv").write_text(",".join(feeds.PAYMENTS.names) + "\no3,1,card,1,5.00\n")
    for name in ("a.csv", "b.csv"):
        os.utime(folder / name, (1_500_000_000,) * 2)
    table = str(tmp_path / "bronze")
    bronze.load_bronze(spark, str(tmp_path / "landing"), feeds.PAYMENTS, table, str(tmp_path / "checkpoint"))
    at = dt.datetime.fromtimestamp(1_500_000_000, dt.timezone.utc)
    assert normalized(spark_rows(bronze.file_audit(bronze.read_bronze(spark, table), "payment_feed"))) == normalized(
        [("payment_feed", "order_payments/a.csv", 2, 1, at), ("payment_feed", "order_payments/b.csv", 1, 0, at)])


def test_null_profile_counts_each_column(spark, data_root):
    base = f"{data_root}/odd"
    want = []
    for table in FEED_TABLES:
        if table == "lineitem":
            continue
        rows = duckdb.sql(f"SELECT * FROM '{base}/{table}.parquet'")
        n = rows.aggregate("count(*)").fetchall()[0][0]
        want += [(table, c, n, n - rows.aggregate(f'count("{c}")').fetchall()[0][0]) for c in rows.columns]
    assert normalized(spark_rows(monitoring.null_profile(spark, base))) == normalized(want)
    empty = spark.createDataFrame([], "a int, b string")
    assert sorted(spark_rows(monitoring.null_counts(empty, "t"))) == [("t", "a", 0, 0), ("t", "b", 0, 0)]


def test_previews_are_rows_of_the_fact(spark, data_root):
    base = f"{data_root}/odd"
    fact = [tuple(r) for r in gold.fct_order_items(spark, base).collect()]
    preview = normalized(spark_rows(gold.limit_rows(spark, base)))
    assert preview.total() == min(50, len(fact)) and preview <= normalized(fact)
    names = gold.fct_order_items(spark, base).columns
    nulls_first = lambda values: [(v is not None, v) if v is not None else (False,) for v in values]
    at = names.index("order_purchase_timestamp")
    first = sorted(fact, key=lambda r: nulls_first([r[at], *r[:at], *r[at + 1:]]))[:10]
    got = sorted(spark_rows(gold.earliest_items(spark, base)), key=lambda r: r[-1])
    assert got == [(*r, i) for i, r in enumerate(first, 1)]
