"""After a withdrawal every table equals one built from the remaining files alone."""

from compare import normalized, spark_rows
from emporium.feeds import read_table
from emporium.plans.gold import LandedWarehouse
from emporium.plans.withdrawal import FEEDS, FILE, TABLES, DeliveredWarehouse, row_changes, withdraw_deliveries


def contents(warehouse):
    return {name: normalized(spark_rows(warehouse.table(name))) for name in TABLES}


def built(spark, base):
    w = LandedWarehouse(spark, base)
    tables = (w.geolocations(), w.customers(), w.sellers(), w.orders(), w.products(), w.order_items(), w.payments(),
              w.reviews(), w.customer_dim(), w.seller_dim(), w.fact())
    return {name: normalized(spark_rows(table)) for name, table in zip(TABLES, tables)}


def test_tables_equal_those_of_the_remaining_files(spark, data_root, tmp_path):
    base, march = f"{data_root}/odd", "landed_at >= '2018-03-01' AND landed_at < '2018-04-01'"
    for feed in FEEDS:
        read_table(spark, base, feed.name).where(f"NOT ({march})").write.parquet(f"{tmp_path}/left/{feed.name}.parquet")
    old, new = built(spark, base), built(spark, f"{tmp_path}/left")
    want = [(n, old[n].total(), (old[n] - new[n]).total(), (new[n] - old[n]).total(), new[n].total()) for n in TABLES]
    assert sorted(spark_rows(withdraw_deliveries(spark, base))) == sorted(want)
    assert any(removed for _, _, removed, _, _ in want) and any(added for _, _, _, added, _ in want)

    warehouse = DeliveredWarehouse(spark, f"{tmp_path}/warehouse")
    warehouse.load(base)
    files = None
    for feed in FEEDS:
        part = read_table(spark, base, feed.name).where(march).selectExpr(f"src_file AS {FILE}")
        files = part if files is None else files.union(part)
    warehouse.withdraw(files)
    assert contents(warehouse) == new
    paths = {name: warehouse.table(name).inputFiles() for name in TABLES}
    warehouse.withdraw(files)
    warehouse.load(base)  # the withdrawn files are still there
    assert {name: warehouse.table(name).inputFiles() for name in TABLES} == paths


def test_only_tables_that_held_withdrawn_rows_are_built_again(spark, data_root, tmp_path):
    warehouse = DeliveredWarehouse(spark, f"{tmp_path}/warehouse")
    warehouse.load(f"{data_root}/sf0.001")
    before = {name: warehouse.table(name) for name in TABLES}
    file = warehouse.table("bronze_products").select(FILE).limit(1)
    warehouse.withdraw(file.union(file))
    again = {name for name in TABLES if warehouse.table(name).inputFiles() != before[name].inputFiles()}
    assert again == {"silver_products", "fct_order_items"}
    for name in set(TABLES) - again:
        n = before[name].count()
        assert spark_rows(row_changes(name, before[name], warehouse.table(name))) == [(name, n, 0, 0, n)]


def test_rows_of_the_same_version_are_counted_without_matching_them(spark, tmp_path, capsys):
    spark.createDataFrame([(1, None), (1, None), (2, "a")], "k int, v string").write.parquet(f"{tmp_path}/t")
    changes = row_changes("t", spark.read.parquet(f"{tmp_path}/t"), spark.read.parquet(f"{tmp_path}/t"))
    assert spark_rows(changes) == [("t", 3, 0, 0, 3)]
    changes.explain()
    assert "hashpartitioning(" not in capsys.readouterr().out


def test_repeats_and_nulls_match_one_to_one(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "a")], "k int, v string")
    after = spark.createDataFrame([(1, None), (2, "b"), (2, "b")], "k int, v string")
    assert spark_rows(row_changes("t", before, after)) == [("t", 3, 2, 2, 3)]
    assert spark_rows(row_changes("t", before.limit(0), after.limit(0))) == [("t", 0, 0, 0, 0)]


def test_rows_are_compared_without_shuffling_them_whole(spark, capsys):
    before = spark.createDataFrame([(None, "a"), ("b", "b")], "k string, v string")
    after = spark.createDataFrame([("a", None), ("b", "b")], "k string, v string")
    changes = row_changes("t", before, after)
    assert spark_rows(changes) == [("t", 2, 1, 1, 2)]
    changes.explain()
    keys = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning(" in line]
    assert keys and all("hashpartitioning(_row#" in line for line in keys)
