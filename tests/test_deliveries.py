"""Tables merged delivery by delivery, one of them stopped halfway and repeated, equal those built in one plan."""

import pytest
from pyspark.sql import functions as F

from compare import normalized, spark_rows
from emporium import feeds
from emporium.plans import merged
from emporium.plans.merged_incremental import BATCH_BUCKET, MergedDimension, VersionedDimension
from emporium.sources.landed import landed_typed


class Stopped(RuntimeError):
    """Stands for a lost driver."""


def stop_once(table):
    """Let ``table`` replace only half of its buckets the next time, then fail."""
    whole = table._publish

    def half(batch_id):
        table._publish = whole
        (table.spark.read.parquet(table.staged(batch_id)).where(F.col(BATCH_BUCKET) % 2 == 0)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_BUCKET).parquet(table.table_path))
        raise Stopped

    table._publish = half


def thirds(rows, cuts):
    """``rows`` in three deliveries, cut at two landing times."""
    at = F.col("ingest_time")
    return [rows.where(at < F.lit(cuts[0])), rows.where((at >= F.lit(cuts[0])) & (at < F.lit(cuts[1]))), rows.where(at >= F.lit(cuts[1]))]


def deliver(table, deliveries, stopped=None):
    """Merge all ``deliveries``; the second is stopped halfway, then comes twice."""
    for number, rows in enumerate(deliveries):
        if number == 1:
            stop_once(stopped or table)
            with pytest.raises(Stopped):
                table.process(rows, number)
            table.process(rows, number)
        table.process(rows, number)


@pytest.mark.parametrize("feed, make, one_plan", [
    (feeds.CUSTOMERS, lambda *at: VersionedDimension(*at, "customer_id", feeds.CUSTOMERS.names, [
        "customer_city", "customer_state"], "customer_sk", 4), merged.merged_dim_customers),
    (feeds.SELLERS, lambda *at: VersionedDimension(*at, "seller_id", feeds.SELLERS.names, [
        "seller_city", "seller_state"], "seller_sk", 4), merged.merged_dim_sellers),
    (feeds.PAYMENTS, lambda *at: MergedDimension(*at, ["order_id", "payment_sequential"], feeds.PAYMENTS.names, [
        "payment_type", "payment_installments", "payment_value"], "payment_sk", 4, "payment_sequential"), merged.merged_dim_payments),
], ids=["customers", "sellers", "payments"])
def test_dimensions(spark, data_root, scratch, feed, make, one_plan):
    rows = landed_typed(spark, f"{data_root}/odd", feed)
    if feed is feeds.CUSTOMERS:
        rows = rows.where("customer_unique_id IS NOT NULL")
    table = make(spark, f"{scratch}/table")
    deliver(table, thirds(rows, rows.select(F.percentile_approx("ingest_time", [0.3, 0.6])).first()[0]))
    want = one_plan(spark, f"{data_root}/odd").drop("geolocation_sk")
    assert normalized(spark_rows(table.current())) == normalized(spark_rows(want))
