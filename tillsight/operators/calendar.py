"""Gap filling: one row per day (and key), missing days as zero."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.formats import day_label


def calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` inclusive.

    A reversed range gives no rows (``sequence`` would count backwards).
    """
    n = (last - first).days + 1
    return spark.range(0, max(n, 0), numPartitions=1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
    )


def fill_calendar(
    series: DataFrame,
    first: dt.date,
    last: dt.date,
    zeros: dict[str, object],
    keys: DataFrame | None = None,
    label: bool = True,
) -> DataFrame:
    """Every day from ``first`` to ``last`` (for every row of ``keys``).

    ``series`` holds ``day`` (plus the key columns) and value columns; days
    absent from it take the values in ``zeros``. The calendar is bounded by
    the range length, so crossing it with the keys is the size of the output.
    """
    days = calendar(series.sparkSession, first, last)
    grid = days if keys is None else keys.crossJoin(F.broadcast(days))
    join_cols = ["day"] if keys is None else list(keys.columns) + ["day"]
    filled = grid.join(series, join_cols, "left")
    out = [F.col(c) for c in join_cols]
    if label:
        out.append(day_label("day").alias("label"))
    for name, zero in zeros.items():
        dtype = series.schema[name].dataType
        out.append(F.coalesce(F.col(name), F.lit(zero).cast(dtype)).alias(name))
    return filled.select(out)
