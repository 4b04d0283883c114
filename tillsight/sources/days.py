"""Tables kept per calendar day, of which single days are replaced while all others stay as they are.

Each update writes the new rows of its days to files of its own, then lists those days as belonging to it. Readers take each day
from the update listed last, so they see an update whole or not at all, and a failed one leaves nothing behind that counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.store import table_exists
from tillsight.sources.tables import table_path

LISTED = "day date, number bigint, batch string"


def _listed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(LISTED).parquet(table_path(root, f"{name}_days"))


def has_days(spark: SparkSession, root: str, name: str) -> bool:
    """Whether table ``name`` was written under ``root`` before."""
    return table_exists(spark, root, f"{name}_days")


def replace_days(df: DataFrame, days: DataFrame, root: str, name: str) -> None:
    """Put the rows of ``df`` in the place of all rows of ``days`` (column ``day``); one writer at a time.

    A day without rows in ``df`` becomes empty. Large days are split over several files, small ones aren't.
    """
    spark, batch = df.sparkSession, f"batch-{uuid.uuid4().hex}"
    last = _listed(spark, root, name).agg(F.max("number")).first()[0] if has_days(spark, root, name) else None
    df.hint("rebalance", "day").withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch", "day").parquet(table_path(root, name))
    listed = days.select("day").distinct().select("day", F.lit((last or 0) + 1).cast("bigint").alias("number"), F.lit(batch).alias("batch"))
    listed.coalesce(1).write.mode("append").parquet(table_path(root, f"{name}_days"))


def read_days(spark: SparkSession, root: str, name: str, schema: str, days: DataFrame | None = None) -> DataFrame:
    """The table as it stands, or only the given ``days``; files of other days and of replaced ones are skipped."""
    newest = _listed(spark, root, name).groupBy("day").agg(F.max_by("batch", "number").alias("batch"))
    if days is not None:
        newest = newest.join(days.select("day").distinct(), "day", "left_semi")
    rows = spark.read.schema(f"{schema}, batch string").parquet(table_path(root, name))
    return rows.join(newest, ["day", "batch"], "left_semi").drop("batch")
