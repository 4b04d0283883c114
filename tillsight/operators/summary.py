"""A summary of sales per day, cashier and product, and how voided and new sales change it.

A sale belongs to one day and one cashier and is voided or posted whole, so all four figures add up: new sales
are added, voided ones subtracted, and no other sale needs to be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.schema import MONEY_SUM

KEY = ["day", "user_id", "product_id"]
FIGURES = {"sales": "bigint", "line_count": "bigint", "units": "bigint", "revenue": MONEY_SUM}
SUMMARY = "day date, user_id bigint, product_id bigint, sales bigint, line_count bigint, units bigint, revenue decimal(20,2)"


def sales_summary(headers: DataFrame, items: DataFrame, parts: int | None = None) -> DataFrame:
    """Number of sales and lines, units and revenue per day, cashier and product.

    A product on several lines of one sale counts once in ``sales``. Lines without a header and sales without
    lines or a date are left out. Lines are grouped by sale where the join has put them, without a further shuffle.
    ``parts`` sets the number of tasks that join and group them; for large tables it should grow with the lines.
    """
    dated = headers.where(F.col("sale_date").isNotNull()).select("sale_id", "user_id", F.to_date("sale_date").alias("day"))
    if parts:
        items, dated = items.repartition(parts, "sale_id"), dated.repartition(parts, "sale_id")
    per_sale = items.join(dated, "sale_id").groupBy("sale_id", *KEY).agg(
        F.lit(1).alias("sales"), F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")
    )
    return _added_up(per_sale)


def _added_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*KEY).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in FIGURES.items()])


def with_changes(summary: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``summary`` without the sales summed in ``removed`` and with those in ``added``; rows left without a line disappear."""
    minus = removed.select(*KEY, *[(-F.col(c)).cast(kind).alias(c) for c, kind in FIGURES.items()])
    return _added_up(summary.unionByName(minus).unionByName(added)).where("line_count <> 0")
