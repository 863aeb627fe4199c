"""Kept plus quarantined rows equal the input, per feed; alerts follow the
strict 10% threshold."""

import pytest
from pyspark.sql import functions as F

from emporium import feeds
from emporium.feeds import read_feed
from emporium.operators import quality


@pytest.mark.parametrize("name", sorted(quality.FEED_RULES))
def test_split_is_a_partition_of_the_input(spark, data_root, name):
    feed = feeds.BY_NAME[name]
    raw = read_feed(spark, f"{data_root}/odd", feed)
    kept, flagged = quality.split_quarantine(raw, quality.FEED_RULES[name], feed.names)
    assert kept.count() + flagged.count() == raw.count()
    assert flagged.where(F.size("failed_rules") == 0).count() == 0


def test_alert_threshold_is_strict(spark):
    # Made-up loads: 1 of 10 and 2 of 10 rows without an order id.
    rows = [("f1", None if i == 0 else f"o{i}") for i in range(10)]
    rows += [("f2", None if i < 2 else f"o{i}") for i in range(10)]
    df = spark.createDataFrame(rows, "src_file string, order_id string")
    got = {r.src_file: (r.invalid, r.alert) for r in
           quality.load_alerts(df, [quality.VALID_ORDER_ID]).collect()}
    assert got == {"f1": (1, False), "f2": (2, True)}
