"""Dense positions across many partitions equal a sorted enumeration."""

from pyspark.sql import functions as F

from emporium.operators.sequence import positions


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    out = positions(df, [F.col("g"), F.col("k")], "pos", start=100).collect()
    got = sorted((r.pos, r.g, r.k) for r in out)
    want = [(101 + i, g, k) for i, (g, k) in enumerate(sorted((r.g, r.k) for r in df.collect()))]
    assert got == want
