"""Physical plan checks: filters reach the scan, columns are pruned, and no
Cartesian product, Python UDF or single-partition shuffle appears in plans
over table-sized data."""

import pytest

from emporium.plans import marts
from emporium.plans.gold import LandedWarehouse

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "Exchange SinglePartition"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def builders(spark, base):
    w = LandedWarehouse(spark, base)
    return {
        "fact": lambda: w.fact(),
        "customers": lambda: w.customers(),
        "customer_history": lambda: w.customer_dim(),
        "monthly_revenue": lambda: marts.monthly_revenue_by_category(spark, base),
        "seller_scorecard": lambda: marts.seller_scorecard(spark, base),
        "top_sellers": lambda: marts.top_sellers_by_month(spark, base),
        "basket_pairs": lambda: marts.product_pairs(w.order_items()),
        "payment_mix": lambda: marts.payment_mix_by_type(spark, base),
    }


@pytest.mark.parametrize("name", ["fact", "customers", "customer_history", "monthly_revenue",
                                  "seller_scorecard", "top_sellers", "basket_pairs", "payment_mix"])
def test_no_banned_operators(spark, sf001, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(builders(spark, sf001)[name]())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for op in BANNED:
        assert op not in plan, f"{op} in plan of {name}"


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_of(LandedWarehouse(spark, sf001).fact())
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "payment_feed" in line]
    assert scans, plan
    assert all("payment_type" not in s for s in scans)
    assert any("PushedFilters: [IsNotNull(order_id)]" in s for s in scans)
