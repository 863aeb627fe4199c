"""CRM contact pages: nested JSON documents flattened to one row per contact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from emporium.plans.tables import publish

PROPERTIES = StructType([
    StructField(name, StringType()) for name in
    ("firstname", "lastname", "email", "createdate", "lastmodifieddate", "hs_object_id")
])

CONTACT = StructType([
    StructField("id", StringType()),
    StructField("archived", BooleanType()),
    StructField("createdAt", StringType()),
    StructField("updatedAt", StringType()),
    StructField("url", StringType()),
    StructField("properties", PROPERTIES),
])

# Schema of one landed page; passing it means an empty page still resolves.
PAGE = StructType([StructField("results", ArrayType(CONTACT))])


def read_contact_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON pages (one document per file) with the fixed schema."""
    return spark.read.schema(PAGE).option("multiLine", "true").json(path)


def flatten_contacts(pages: DataFrame, *page_columns: str) -> DataFrame:
    """One row per element of ``results`` over all pages; empty or NULL
    ``results`` give no rows; values are copied as they are. ``page_columns``
    of the page follow the contact's."""
    contact = pages.select(F.explode("results").alias("c"), *page_columns)
    return contact.select(
        F.col("c.id").alias("contact_id"),
        F.col("c.archived").alias("archived"),
        F.col("c.createdAt").alias("created_at"),
        F.col("c.updatedAt").alias("updated_at"),
        F.col("c.url").alias("url"),
        F.col("c.properties.firstname").alias("firstname"),
        F.col("c.properties.lastname").alias("lastname"),
        F.col("c.properties.email").alias("email"),
        F.col("c.properties.createdate").alias("property_createdate"),
        F.col("c.properties.lastmodifieddate").alias("property_lastmodifieddate"),
        F.col("c.properties.hs_object_id").alias("hs_object_id"),
        *page_columns,
    )


def load_contacts(spark: SparkSession, pages_path: str, table_path: str) -> DataFrame:
    """Replace the contacts table published at ``table_path`` with the flattened
    contents of every landed page; the result depends only on the pages present."""
    return publish(flatten_contacts(read_contact_pages(spark, pages_path)), table_path)
