"""Reports against plain recounts of the same feeds."""

import pytest
from pyspark.sql import functions as F

from emporium.plans import marts, reports
from emporium.plans.entities import Entities


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_item_reviews_has_each_items_reviews(spark, base):
    got = reports.fct_item_reviews(spark, base).collect()
    reviews = {}
    for r in spark.read.parquet(f"{base}/review_feed.parquet").collect():
        if r.review_id and r.order_id:
            reviews.setdefault(r.order_id, set()).add(r.review_id)
    want = {(i.order_id, i.order_item_id, r) for i in Entities(spark, base).items().collect()
            for r in reviews.get(i.order_id, {None})}
    assert {(r.order_id, r.order_item_id, r.review_id) for r in got} == want
    assert len(got) == len(want)


def test_reconciliation_names_each_order_once(spark, base):
    got = {r.order_id: r for r in reports.payment_reconciliation(spark, base).collect()}
    e = Entities(spark, base)
    items, paid = e.items().collect(), e.payments().collect()
    assert got.keys() == {r.order_id for r in items} | {r.order_id for r in paid}
    cost, money = {}, {}
    for r in items:
        cost.setdefault(r.order_id, []).append((r.price, r.freight_value))
    for r in paid:
        money.setdefault(r.order_id, []).append((r.payment_value,))
    for order, r in got.items():
        amounts = [a for pair in cost.get(order, []) for a in pair], [a for (a,) in money.get(order, [])]
        difference = sum(a or 0 for a in amounts[1]) - sum(a or 0 for a in amounts[0])
        want = ("no_items" if order not in cost else "unpaid" if order not in money
                else "unclear" if None in amounts[0] + amounts[1] else
                "matched" if difference == 0 else "underpaid" if difference < 0 else "overpaid")
        assert (r.result, r.difference) == (want, difference)


def test_each_purchased_item_has_one_seller_version(spark, base):
    got = reports.items_with_seller_at_purchase(spark, base)
    e = Entities(spark, base)
    assert got.count() == e.items().join(e.purchased_orders(), "order_id").count()
    known = e.seller_latest().select("seller_id")
    assert got.where("seller_sk is null").join(known, "seller_id", "left_semi").isEmpty()


def test_link_audit_counts_orphans(spark, base):
    got = reports.link_audit(spark, base).collect()
    assert len(got) == 9
    for r in got:
        key = next(link[3] for link in reports.LINKS if link[:2] == (r.child_table, r.child_column))
        child = [x[0] for x in spark.read.parquet(f"{base}/{r.child_table}.parquet").select(r.child_column).collect()]
        parent = {x[0] for x in spark.read.parquet(f"{base}/{r.parent_table}.parquet").select(key).collect()} - {None}
        orphans = [k for k in child if k is not None and k not in parent]
        assert (r.rows, r.null_keys, r.orphan_rows, r.missing_keys, r.unused_parents) == (
            len(child), child.count(None), len(orphans), len(set(orphans)), len(parent - set(child)))


def test_cube_totals_agree_with_their_parts(spark, base):
    cube = reports.sales_cube(spark, base).cache()
    detail = cube.where("not all_months and not all_states and not all_categories")
    total = cube.where("all_months and all_states and all_categories").first()
    assert detail.agg(F.sum("items"), F.sum("revenue")).first() == (total["items"], total["revenue"])
    monthly = cube.where("not all_months and all_states and not all_categories").select(
        "month", "category_english", "items", "revenue")
    assert monthly.exceptAll(marts.monthly_revenue_by_category(spark, base).drop("freight")).isEmpty()
