"""Approximate marts against exact brute-force answers on the same rows."""

import math

from pyspark.sql import functions as F

from emporium.plans import marts
from emporium.plans.entities import Entities, delivery_columns, month_of


def test_distinct_persons_within_bounds(spark, sf001):
    e = Entities(spark, sf001)
    latest = e.customer_latest().select("customer_id", "customer_unique_id", "customer_state")
    exact = e.purchased_orders().select("customer_id", month_of("order_purchase_timestamp").alias("month")) \
        .join(latest, "customer_id", "left").groupBy("month", "customer_state") \
        .agg(F.count_distinct("customer_unique_id").alias("exact"))
    got = marts.approx_distinct_customers_by_state_month(spark, sf001)
    ex = exact.withColumnRenamed("month", "m").withColumnRenamed("customer_state", "s")
    cond = (got["month"] == ex["m"]) & got["customer_state"].eqNullSafe(ex["s"])
    rows = got.join(ex, cond, "full_outer").collect()
    assert all(r["persons"] is not None and r["exact"] is not None for r in rows)
    errors = [abs(r["persons"] - r["exact"]) / max(r["exact"], 1) for r in rows]
    assert max(errors) <= 0.15
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)


def test_percentiles_are_values_within_rank_tolerance(spark, sf001):
    e = Entities(spark, sf001)
    orders = e.current_orders().select("order_id", "customer_id", *delivery_columns()).where("delivered") \
        .join(e.customer_states(), "customer_id", "left")
    values = {}
    for r in orders.select("customer_state", "delivery_days").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in marts.approx_delivery_days_percentiles(spark, sf001).collect():
        vals = sorted(values[r["customer_state"]], key=lambda v: (v is None, v))
        n = len(vals)
        assert r["delivered_orders"] == n
        tol = max(1, 0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            if got is None:
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters_exact_set(spark, sf001):
    items = Entities(spark, sf001).items().where(F.col("product_id").isNotNull())
    n = items.count()
    counts = {r[0]: r[1] for r in items.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["items"] for r in marts.approx_heavy_hitter_products(spark, sf001).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(c - counts[p]) <= 0.001 * n for p, c in got.items())
