"""Silver tables and histories built by their incremental hops equal the
one-plan batch builds."""

import pytest

from compare import normalized, spark_rows
from emporium.plans import gold, silver_tables
from emporium.plans.gold import LandedWarehouse

CASES = {
    "silver_geolocations": "geolocations", "silver_customers": "customers",
    "silver_sellers": "sellers", "silver_orders": "orders", "silver_products": "products",
    "silver_order_items": "order_items", "silver_payments": "payments",
    "silver_reviews": "reviews",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_silver_hop_equals_batch(spark, data_root, name):
    base = f"{data_root}/odd"
    got = getattr(silver_tables, name)(spark, base)
    want = getattr(LandedWarehouse(spark, base), CASES[name])()
    assert got.columns == want.columns
    assert normalized(spark_rows(got)) == normalized(spark_rows(want))


@pytest.mark.parametrize("name,builder", [("dim_customers", "customer_dim"), ("dim_sellers", "seller_dim")])
def test_history_hop_equals_batch(spark, data_root, name, builder):
    base = f"{data_root}/odd"
    got = getattr(gold, name)(spark, base)
    want = getattr(LandedWarehouse(spark, base), builder)()
    assert got.columns == want.columns
    assert normalized(spark_rows(got)) == normalized(spark_rows(want))
