"""Keys for rows whose doc_id may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_unique_ids(docs: DataFrame) -> bool:
    """Whether every row has a doc_id that no other row has; reads that column only."""
    return docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1 or doc_id is null").isEmpty()


def row_key(docs: DataFrame) -> Column:
    """A long that only equal texts with equal ids share: doc_id where that is unique, else a hash of both."""
    return F.col("doc_id").cast("long") if has_unique_ids(docs) else F.xxhash64("doc_id", "text")
