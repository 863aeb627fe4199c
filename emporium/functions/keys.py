"""Hash surrogate keys.

Spark's ``xxhash64`` is XXH64 with seed 42 over the UTF-8 bytes of a string,
returned as a signed BIGINT, so keys are computed inside the JVM and are the
same on every executor and every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zip_key(zip_text: Column) -> Column:
    """Geolocation key of a zip prefix's exact text ('01001' and '1001' differ)."""
    return F.xxhash64(zip_text)


def timestamp_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (with a fraction only when it is nonzero), in the
    session time zone, which jobs pin to UTC."""
    return ts.cast("string")


def version_key(business_key: Column, start_at: Column) -> Column:
    """Key of one type 2 version: XXH64 of the business key followed by the
    version's start time as text."""
    return F.xxhash64(F.concat(business_key, timestamp_text(start_at)))
