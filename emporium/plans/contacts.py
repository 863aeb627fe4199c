"""The current, cleaned record of every CRM contact, kept by merging landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.feeds import CONTACT_PAGES, LANDED_AT, read_table
from emporium.functions.typed import cleaned
from emporium.operators.rows import pick_row
from emporium.plans.tables import job_folder, read_if_written
from emporium.sources.contacts import flatten_contacts

BATCH = "_batch"
# Files, and so deliveries, that the landed pages are written as.
DELIVERIES = 4


def current_records(records: DataFrame) -> DataFrame:
    """Per contact, the record updated last; ties take the latest landed, then the greatest record."""
    return pick_row(records.where(F.col("contact_id").isNotNull()), ["contact_id"],
                    ["updated_at", LANDED_AT], greatest=True)


def cleaned_contacts(current: DataFrame) -> DataFrame:
    """Names without outer spaces, emails also in lower case; empty ones are NULL."""
    return current.select(
        "contact_id", "archived", "created_at", "updated_at", "url",
        cleaned(F.col("firstname")).alias("firstname"), cleaned(F.col("lastname")).alias("lastname"),
        F.lower(cleaned(F.col("email"))).alias("email"))


class ContactBook:
    """Current contact records at ``path``, one partition per merged delivery.

    Each delivery merges with the partition before its own and replaces only its
    own, so one that is merged again after a failure gives the same table. The
    records keep their landing time, so deliveries may come in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def records(self, before: int | None = None) -> DataFrame | None:
        """Records after the last delivery (before number ``before``)."""
        table = read_if_written(self.spark, self.path)
        if table is None:
            return None
        if before is not None:
            table = table.where(F.col(BATCH) < before)
        last = table.agg(F.max(BATCH)).first()[0]
        return None if last is None else table.where(F.col(BATCH) == last).drop(BATCH)

    def merge(self, pages: DataFrame, number: int) -> None:
        """Merge landed pages (results, landed_at) as delivery ``number``."""
        records = flatten_contacts(pages, LANDED_AT)
        known = self.records(before=number)
        if known is not None:
            records = known.unionByName(records)
        (current_records(records).withColumn(BATCH, F.lit(number).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.path))


def contacts_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the contact pages in a bronze table, merge each delivery from there into the
    contact book, and return its cleaned records."""
    folder = job_folder(spark, "contacts_current")
    book = ContactBook(spark, f"{folder}/contacts")
    pages = read_table(spark, base_dir, CONTACT_PAGES)
    bronze = f"{folder}/bronze/contact_pages"
    pages.repartitionByRange(DELIVERIES, LANDED_AT).write.parquet(bronze)
    stream = spark.readStream.schema(pages.schema).option("maxFilesPerTrigger", "1").parquet(bronze)
    (stream.writeStream.foreachBatch(book.merge).option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    records = book.records()
    if records is None:
        records = flatten_contacts(pages, LANDED_AT).limit(0)
    return cleaned_contacts(records)
