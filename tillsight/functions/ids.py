"""Dense id assignment without a single-task global window.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id``
leaves gaps. Instead the rows are range-partitioned on the ordering columns
(balanced by sampling, so a hot value cannot pile up in one task when the
ordering is unique), numbered within each range partition, and shifted by the
row counts of the partitions before them. The per-partition counts form a
table with one row per partition, which is the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.store import cut_lineage


def assign_dense_ids(
    df: DataFrame,
    order: list[str | Column],
    base: DataFrame,
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``base`` + 1, 2, ... in ``order``.

    ``base`` is a one-row DataFrame with a single ``base`` column (for
    example the largest existing id). ``order`` must be unique per row.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id())
    # Stored before it is read twice: each run of the range partitioning samples its own bounds.
    positioned = cut_lineage(
        ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)))
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .crossJoin(F.broadcast(base.select(F.col("base").cast("bigint").alias("_base"))))
        .withColumn(id_col, (F.col("_base") + F.col("_off") + F.col("_pos")).cast("bigint"))
        .drop("_part", "_pos", "_off", "_base")
    )


def next_id_base(table: DataFrame, id_col: str) -> DataFrame:
    """One row, column ``base``: the largest ``id_col`` in ``table`` (0 when empty)."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("base"))
