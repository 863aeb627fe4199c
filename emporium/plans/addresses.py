"""Customer and seller addresses, standardised against the surveyed zip areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.feeds import CUSTOMERS, GEOLOCATIONS, LANDED_AT, SELLERS, Feed, read_feed
from emporium.functions.typed import cleaned
from emporium.operators.rows import latest_row, pick_row
from emporium.session import configure


def standard_zip(text: Column) -> Column:
    """Five digits, with lost leading zeros put back; NULL for anything else."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[0-9]{1,5}\z"), F.lpad(trimmed, 5, "0"))


def _address(prefix: str) -> list[Column]:
    return [standard_zip(F.col(f"{prefix}_zip_code_prefix")).alias("zip"),
            F.lower(cleaned(F.col(f"{prefix}_city"))).alias("city"),
            F.upper(cleaned(F.col(f"{prefix}_state"))).alias("state")]


def area_addresses(points: DataFrame) -> DataFrame:
    """Per zip, the most frequent (city, state) among surveyed points that have both."""
    counts = points.dropna().groupBy("zip", "city", "state").agg((-F.count(F.lit(1))).alias("_fewer"))
    return pick_row(counts, ["zip"], ["_fewer"]).select(
        "zip", F.col("city").alias("area_city"), F.col("state").alias("area_state"))


def conform(parties: DataFrame, areas: DataFrame) -> DataFrame:
    """Take city and state from the party's zip area where it has an address."""
    surveyed = F.col("area_city").isNotNull()
    return parties.join(areas, "zip", "left").select(
        "party", "party_id", "zip",
        F.when(surveyed, F.col("area_city")).otherwise(F.col("city")).alias("city"),
        F.when(surveyed, F.col("area_state")).otherwise(F.col("state")).alias("state"),
        surveyed.alias("surveyed"))


def conformed_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest address of every customer and seller, so that reports by city and state add up."""
    configure(spark)

    def latest(feed: Feed, party: str) -> DataFrame:
        rows = read_feed(spark, base_dir, feed).where(F.col(f"{party}_id").isNotNull()).select(
            F.lit(party).alias("party"), F.col(f"{party}_id").alias("party_id"), LANDED_AT,
            *_address(party))
        return latest_row(rows, ["party", "party_id"], LANDED_AT)

    points = read_feed(spark, base_dir, GEOLOCATIONS).select(*_address("geolocation"))
    return conform(latest(CUSTOMERS, "customer").unionByName(latest(SELLERS, "seller")), area_addresses(points))
