"""Partitioned writes read back whole; compaction keeps rows and cuts files."""

from pyspark.sql import functions as F

from compare import normalized, spark_rows
from emporium.plans.storage import compact, partition_counts, write_partitioned


def test_partitioned_round_trip_keeps_null_and_text(spark, scratch):
    rows = [("a", "SP"), ("b", None), ("c", "sp"), ("d", "01"), ("e", "SP")]
    df = spark.createDataFrame(rows, "customer_id string, customer_state string")
    back = write_partitioned(df, f"{scratch}/t", "customer_state")
    assert normalized(spark_rows(back)) == normalized(rows)
    assert dict(spark_rows(partition_counts(back, "customer_state"))) == {"SP": 2, None: 1, "sp": 1, "01": 1}


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 7).cast("string").alias("k"))
    df.repartition(40).write.parquet(f"{scratch}/src")
    before = len(spark.read.parquet(f"{scratch}/src").inputFiles())
    out = compact(spark, f"{scratch}/src", f"{scratch}/dst")
    after = len(out.inputFiles())
    assert 1 <= after < before
    assert normalized(spark_rows(out)) == normalized(spark_rows(df))
