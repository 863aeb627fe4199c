"""A published table is replaced under its own name, and its readers finish undisturbed."""

from emporium.plans import gold
from emporium.plans.tables import publish, published, published_at


def test_a_second_run_is_read_under_the_same_name(spark, data_root, scratch):
    first = gold.dim_orders(spark, f"{data_root}/sf0.001", scratch)
    n = first.count()
    second = gold.dim_orders(spark, f"{data_root}/odd", scratch)
    assert published(spark, f"{scratch}/dim_orders").count() == second.count() != n
    assert first.count() == n


def test_a_run_that_fails_leaves_the_old_table(spark, scratch):
    assert published_at(spark, f"{scratch}/t") is None
    publish(spark.range(3), f"{scratch}/t")
    try:
        publish(spark.range(5).selectExpr("assert_true(id < 3) AS id"), f"{scratch}/t")
    except Exception as error:
        assert "is not true" in str(error)
    assert published(spark, f"{scratch}/t").count() == 3
