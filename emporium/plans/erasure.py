"""Erasing persons from the cleaned sales tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.feeds import CUSTOMERS, ORDERS, read_feed
from emporium.plans.gold import LandedWarehouse
from emporium.plans.tables import job_folder, overwrite


class IncompleteErasure(RuntimeError):
    """Raised when a written table still holds an erased id."""


def _ids(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def _flagged(table: DataFrame, erased: list[DataFrame]) -> DataFrame:
    """Mark with ``_erased`` the rows that hold an id of any of the one-column lists."""
    flags = []
    for ids in erased:
        column = ids.columns[0]
        flag = f"_erased_{column}"
        table = table.join(ids.withColumn(flag, F.lit(True)), column, "left")
        flags.append(F.col(flag).isNotNull())
    return table.withColumn("_erased", reduce(lambda a, b: a | b, flags))


def erase(name: str, table: DataFrame, erased: list[DataFrame], path: str) -> tuple[str, int, int, int]:
    """Write ``table`` to ``path`` without the rows that hold an erased id, and check what was written.

    Returns the table's name and its rows before, erased and left. An erased row
    leaves an empty one in the folder ``_erased=true``, so that the table is computed
    once and rows can be counted afterwards; the table is in ``_erased=false``.
    """
    flagged = _flagged(table, erased)
    flagged.select("_erased", *[F.when(~F.col("_erased"), F.col(c)).alias(c) for c in table.columns]).write.mode(
        "overwrite").partitionBy("_erased").parquet(path)
    written = table.sparkSession.read.schema(table.schema.add("_erased", "boolean")).parquet(path)
    gone, left = written.agg(F.count_if("_erased"), F.count_if(~F.col("_erased"))).first()
    if not _flagged(written.where(~F.col("_erased")).drop("_erased"), erased).where("_erased").isEmpty():
        raise IncompleteErasure(f"{name}: an erased id is still in {path}")
    return name, gone + left, gone, left


def erase_persons(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    """Erase the persons in ``requests`` (customer_unique_id) from customers, orders, items, payments and reviews.

    A person's customer ids and orders are all that any landed row links to them, also rows
    that cleaning dropped. Returns each table's rows before, erased and left.
    """
    folder = job_folder(spark, "erase_persons")
    persons = overwrite(_ids(requests, "customer_unique_id"), f"{folder}/ids/persons")
    customers = overwrite(_ids(read_feed(spark, base_dir, CUSTOMERS).join(
        persons, "customer_unique_id", "left_semi"), "customer_id"), f"{folder}/ids/customers")
    orders = overwrite(_ids(read_feed(spark, base_dir, ORDERS).join(
        customers, "customer_id", "left_semi"), "order_id"), f"{folder}/ids/orders")
    silver = LandedWarehouse(spark, base_dir)
    tables = {
        "silver_customers": (silver.customers(), [persons, customers]),
        "silver_orders": (silver.orders(), [orders]),
        "silver_order_items": (silver.order_items(), [orders]),
        "silver_payments": (silver.payments(), [orders]),
        "silver_reviews": (silver.reviews(), [orders]),
    }
    report = [erase(name, table, erased, f"{folder}/{name}") for name, (table, erased) in tables.items()]
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
