"""Attaching geolocation keys to customers when both feeds arrive as streams.

A zip's key is attached when some geolocation point with exactly that zip
text landed within a landing-time window (365 days either way) of the
customer row. Bounding the match by landing time lets the streaming join
drop state: once both feeds have passed a row's window, no later point can
match it, and an unmatched customer row is emitted with a NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.feeds import CUSTOMERS
from emporium.functions.keys import zip_key

WINDOW_DAYS = 365


def geo_landings(geolocations: DataFrame) -> DataFrame:
    """Distinct (zip text, landing time) pairs of surveyed points: the only
    part of the geolocation feed the join needs."""
    return geolocations.where(F.col("geolocation_zip_code_prefix").isNotNull()).select(
        F.col("geolocation_zip_code_prefix").alias("_zip"),
        F.col("ingest_time").alias("_geo_time")).distinct()


def customers_with_geo(customers: DataFrame, geolocations: DataFrame,
                       window_days: int = WINDOW_DAYS) -> DataFrame:
    """Final result of the streaming join: one row per customer row with a
    person id; ``geolocation_sk`` when a point of its zip landed within the
    window, else NULL.

    Whether a row matches depends only on its (zip, landing time), so the
    band join runs on the distinct pairs of both sides and its yes/no answer
    is joined back on those two columns: no row multiplies, however many
    points match."""
    zip_col = "customer_zip_code_prefix"
    rows = customers.where(F.col("customer_unique_id").isNotNull()) \
        .select(*CUSTOMERS.names, "ingest_time")
    keys = rows.select(F.col(zip_col).alias("_k_zip"), F.col("ingest_time").alias("_k_time")) \
        .where(F.col("_k_zip").isNotNull()).distinct()
    geo = geo_landings(geolocations)
    within = F.abs(F.unix_seconds("_k_time") - F.unix_seconds("_geo_time")) <= window_days * 86400
    hits = keys.join(geo, (keys["_k_zip"] == geo["_zip"]) & within, "left_semi") \
        .withColumn("_hit", F.lit(True))
    out = rows.join(hits, (rows[zip_col] == hits["_k_zip"]) & (rows["ingest_time"] == hits["_k_time"]),
                    "left")
    return out.select(
        *CUSTOMERS.names, "ingest_time",
        F.when(F.col("_hit"), zip_key(F.col(zip_col))).alias("geolocation_sk"))


def attach_keys_stream(customers: DataFrame, geolocations: DataFrame, window_days: int = WINDOW_DAYS,
                       late: str = "1 day") -> DataFrame:
    """Streaming form of :func:`customers_with_geo`, also for rows without a person id.

    A matched row comes out once, from a semi join, as soon as a point matches; an
    unmatched one from an outer join, when both feeds' landing times have passed its
    window. Files may land up to ``late`` out of order. To end the streams, let a
    last row with an empty zip land in both feeds, more than the window and ``late``
    after all others: it drives out the rows that still wait. It has no person id,
    which is why such rows are dropped only from the written result
    (:func:`drain_keys`)."""
    zip_col = "customer_zip_code_prefix"
    rows = customers.select(*CUSTOMERS.names, "ingest_time").withWatermark("ingest_time", late)
    points = geolocations.select(F.col("geolocation_zip_code_prefix").alias("_zip"),
                                 F.col("ingest_time").alias("_geo_time"))
    points = points.withWatermark("_geo_time", late).dropDuplicates(["_zip", "_geo_time"])
    window = f"INTERVAL {window_days} DAYS"
    near = F.expr(f"{zip_col} = _zip AND _geo_time BETWEEN ingest_time - {window} AND ingest_time + {window}")
    matched = rows.join(points, near, "left_semi").withColumn("geolocation_sk", zip_key(F.col(zip_col)))
    unmatched = rows.join(points, near, "left_outer").where("_geo_time IS NULL").select(
        *rows.columns, F.lit(None).cast("bigint").alias("geolocation_sk"))
    return matched.unionByName(unmatched)


def drain_keys(attached: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Append what the stream can emit now to the table; return the table's rows with a person id."""
    (attached.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    return attached.sparkSession.read.schema(attached.schema).parquet(table_path).where(
        F.col("customer_unique_id").isNotNull())
