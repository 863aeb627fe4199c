"""Merging deliveries one micro-batch at a time equals the closed form over
every landing."""

from pyspark.sql import functions as F

from compare import normalized, spark_rows
from emporium import feeds
from emporium.plans.merged import merged_upsert_state
from emporium.plans.merged_incremental import MergedDimension
from emporium.sources.landed import landed_typed

UPDATES = ["order_status", "order_purchase_timestamp", "order_approved_at",
           "order_delivered_carrier_date", "order_delivered_customer_date",
           "order_estimated_delivery_date"]


def test_three_deliveries_equal_closed_form(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    typed = landed_typed(spark, base, feeds.ORDERS)
    cuts = typed.select(F.percentile_approx("ingest_time", [1 / 3, 2 / 3])).first()[0]
    bronze = f"{scratch}/bronze"
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = typed
        if lo is not None:
            part = part.where(F.col("ingest_time") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("ingest_time") < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(bronze)
    stream = spark.readStream.schema(typed.schema).option("maxFilesPerTrigger", 1).parquet(bronze)
    dim = MergedDimension(spark, f"{scratch}/dim", ["order_id"], feeds.ORDERS.names, UPDATES,
                          "order_sk", buckets=8)
    dim.run(stream, f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/dim/state/max_key").count() == 3
    want = merged_upsert_state(typed.where("order_id IS NOT NULL"), ["order_id"], feeds.ORDERS.names,
                               UPDATES, "order_sk")
    assert normalized(spark_rows(dim.current())) == normalized(spark_rows(want))


def _with_feed(rows, base):
    rows.coalesce(1).write.mode("append").parquet(f"{base}/order_feed.parquet")
    return base
