"""Erased persons leave no row behind, and nobody else loses one."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from compare import normalized, spark_rows
from emporium.feeds import CUSTOMERS, ORDERS, read_feed
from emporium.plans import erasure
from emporium.plans.gold import LandedWarehouse


def test_counts_match_recount(spark, data_root):
    for size in ("odd", "sf0.001"):
        base = f"{data_root}/{size}"
        feed = read_feed(spark, base, CUSTOMERS)
        requests = feed.where("customer_unique_id LIKE '%0'").select("customer_unique_id")
        persons = {r[0] for r in requests.collect()}
        ids = {r.customer_id for r in feed.collect() if r.customer_unique_id in persons} - {None}
        orders = {r.order_id for r in read_feed(spark, base, ORDERS).collect() if r.customer_id in ids} - {None}
        silver = LandedWarehouse(spark, base)
        customers = silver.customers().collect()
        want = [("silver_customers", len(customers),
                 sum(r.customer_unique_id in persons or r.customer_id in ids for r in customers))]
        for name, table in (("silver_orders", silver.orders()), ("silver_order_items", silver.order_items()),
                            ("silver_payments", silver.payments()), ("silver_reviews", silver.reviews())):
            rows = table.select("order_id").collect()
            want.append((name, len(rows), sum(r.order_id in orders for r in rows)))
        got = spark_rows(erasure.erase_persons(spark, base, requests))
        assert normalized(got) == normalized([(n, b, e, b - e) for n, b, e in want])
        assert all(e for _, _, e in want)


def test_other_rows_stay_and_a_second_run_erases_nothing(spark, scratch):
    table = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "order_id string, n int")
    gone = spark.createDataFrame([("b",)], "order_id string")
    assert erasure.erase("orders", table, [gone], f"{scratch}/once") == ("orders", 4, 1, 3)
    left = spark.read.parquet(f"{scratch}/once/_erased=false")
    assert normalized(spark_rows(left)) == normalized([("a", 1), ("a", 1), (None, 3)])
    assert erasure.erase("orders", left, [gone], f"{scratch}/twice") == ("orders", 3, 0, 3)


def test_a_model_can_be_fitted_after_an_erasure(spark, scratch):
    table = spark.createDataFrame([("a", 1.0, 1.0), ("b", 2.0, 0.0)], "order_id string, x double, y double")
    erasure.erase("orders", table, [spark.createDataFrame([("b",)], "order_id string")], f"{scratch}/table")
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(table)
    LogisticRegression(labelCol="y").fit(rows).write().save(f"{scratch}/model")
