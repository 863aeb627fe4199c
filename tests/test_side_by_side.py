"""Warehouse hops that need nothing from each other run at the same time."""

import threading

import pytest

from emporium import feeds
from emporium.plans import bronze
from emporium.plans.refresh import Warehouse, side_by_side


def test_feeds_load_at_the_same_time(spark, scratch, monkeypatch):
    # Every load waits for two others, so loads one after another would time out.
    others = threading.Barrier(3, timeout=20)
    monkeypatch.setattr(bronze, "load_bronze", lambda *args: others.wait() >= 0 and 1)
    assert Warehouse(spark, f"{scratch}/landing", f"{scratch}/wh").load_bronze() == len(feeds.CSV_FEEDS)


def test_an_error_of_one_hop_is_raised():
    with pytest.raises(ZeroDivisionError):
        side_by_side(lambda n: 1 // n, [1, 0, 2])
