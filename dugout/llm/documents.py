"""Telling documents apart when some have no id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """The doc_id or, without one, a number of at least 2**62 made from the text, so that only equal texts share it."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))


def with_key(documents: DataFrame) -> DataFrame:
    """(key, row): the document's key beside all its columns, whose names then can't clash with others."""
    return documents.select(document_key().alias("key"), F.struct("*").alias("row"))
