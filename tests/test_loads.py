"""Loads over several runs: late files, late surveys, tables of other owners, and storage errors."""

import os
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import normalized, spark_rows
from emporium import feeds
from emporium.plans import bronze, monitoring, silver_tables
from emporium.plans.gold import LandedWarehouse
from emporium.plans.refresh import Warehouse
from emporium.plans.tables import read_if_written
from emporium.sources.landed import landed_bronze


def test_a_file_much_older_than_the_last_is_loaded_once(spark, tmp_path):
    folder = tmp_path / "landing" / feeds.SELLERS.folder
    folder.mkdir(parents=True)
    table = str(tmp_path / "bronze")
    for name, days in (("new", 0), ("old", 30), (None, 0)):
        if name:
            file = folder / f"{name}.csv"
            file.write_text(",".join(feeds.SELLERS.names) + f"\n{name},01001,sao paulo,SP\n")
            os.utime(file, (time.time() - days * 86400,) * 2)
        bronze.load_bronze(spark, str(tmp_path / "landing"), feeds.SELLERS, table, str(tmp_path / "checkpoint"))
    assert sorted(r.seller_id for r in spark.read.parquet(table).collect()) == ["new", "old"]


def test_geolocations_that_land_last_reach_every_table(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    wh = Warehouse(spark, "", str(tmp_path / "wh"))
    wh.register()
    wh.seed_bronze(base, ["customers", "sellers"])
    points = landed_bronze(spark, base, feeds.GEOLOCATIONS)
    early = F.crc32(F.coalesce("geolocation_zip_code_prefix", F.lit(""))) % 2 == 0
    for part in (points.where(early), points.where(~early)):
        part.write.mode("append").parquet(wh.path("bronze", "geolocations"))
        wh.seed_bronze(base, [])
        wh.load_silver(only=["geolocations"])
        wh.load_silver(only=["customers", "sellers"])
        wh.load_histories()
    batch = LandedWarehouse(spark, base)
    for layer, name, want in (("silver", "customers", batch.customers()), ("silver", "sellers", batch.sellers()),
                              ("gold", "dim_customers", batch.customer_dim()), ("gold", "dim_sellers", batch.seller_dim())):
        got = wh.read(layer, name)
        assert got.columns == want.columns
        assert normalized(spark_rows(got)) == normalized(spark_rows(want)), name


def test_jobs_leave_tables_of_others_alone(spark, data_root):
    spark.sql("CREATE DATABASE IF NOT EXISTS silver")
    spark.sql("CREATE TABLE silver.orders AS SELECT 1 AS mine")
    silver_tables.silver_orders(spark, f"{data_root}/sf0.001")
    assert spark.table("silver.orders").collect()[0].mine == 1


def test_only_an_absent_table_counts_as_not_written(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "absent")) is None
    with pytest.raises(Exception) as error:
        read_if_written(spark, "nosuchstore://bucket/table")
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_quarantine_writes_both_tables_and_replaces_them(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    for _ in range(2):
        returned = monitoring.split_feeds(spark, base, str(tmp_path))
    quarantined = {r.feed: r["count"] for r in returned.groupBy("feed").count().collect()}
    for name in ("order_feed", "review_feed", "geo_feed"):
        kept = spark.read.parquet(f"{tmp_path}/silver/{name}").count()
        assert kept + quarantined.get(name, 0) == spark.read.parquet(f"{base}/{name}.parquet").count()


def test_changing_headers_bind_by_name_in_one_load(spark, tmp_path):
    folder = tmp_path / "landing" / feeds.SELLERS.folder
    folder.mkdir(parents=True)
    table = str(tmp_path / "bronze")
    load = lambda: bronze.load_evolving(spark, str(tmp_path / "landing"), feeds.SELLERS, table, str(tmp_path / "checkpoint"))
    # Made-up sellers. The second run meets an added column, another order and a missing column at once.
    (folder / "a.csv").write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\na,01001,sao paulo,SP\n")
    load()
    (folder / "b.csv").write_text('seller_state,seller.rating,seller_city,seller_zip_code_prefix,seller_id\nRJ,5,"rio, centro",20000,b\n')
    (folder / "c.csv").write_text("seller_id,seller_city,seller_state\nc,,MG\n")
    load()
    load()
    got = {r[0]: tuple(r)[1:5] for r in bronze.read_evolving(spark, table, feeds.SELLERS).collect()}
    assert got == {"a": ("01001", "sao paulo", "SP", None), "b": ("20000", "rio, centro", "RJ", "5"),
                   "c": (None, None, "MG", None)}
    assert bronze.added_columns(spark, table) == ["seller.rating"]
    (folder / "d.csv").write_text("d,30000,santos,SP\n")  # no header
    with pytest.raises(Exception, match="No header in"):
        load()


def test_fields_beyond_a_changing_header_are_rescued(spark, tmp_path):
    folder = tmp_path / "landing" / feeds.SELLERS.folder
    folder.mkdir(parents=True)
    # Made-up sellers; the second has an unquoted comma in its city.
    (folder / "a.csv").write_text("seller_id,seller_zip_code_prefix,seller_state,seller_city\n"
                                  "a,01001,SP,sao paulo\nb,20000,RJ,rio, centro\n")
    table = str(tmp_path / "bronze")
    bronze.load_evolving(spark, str(tmp_path / "landing"), feeds.SELLERS, table, str(tmp_path / "checkpoint"))
    got = {r.seller_id: (r.seller_city, r._rescued_data) for r in bronze.read_evolving(spark, table, feeds.SELLERS).collect()}
    assert got == {"a": ("sao paulo", None), "b": ("rio", '{"_c4":" centro"}')}
