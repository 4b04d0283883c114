"""Checks of recorded sales: totals that don't add up and lines charged too low."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.schema import MONEY, MONEY_SUM
from tillsight.sources.tables import ShopTables


def reconcile_sales(t: ShopTables) -> DataFrame:
    """Sales whose header total is not the sum of their lines, which lack one side, or both.

    Lines are summed per sale before they meet the headers, so each table is read and shuffled once.
    """
    lines = t.sale_items.groupBy("sale_id").agg(F.count(F.lit(1)).alias("line_count"), F.sum("subtotal").cast(MONEY_SUM).alias("line_total"))
    headers = t.sale_headers.select("sale_id", "sale_date", "total_amount", F.lit(True).alias("_header"))
    nothing = F.lit(0).cast(MONEY_SUM)
    both = headers.join(lines, "sale_id", "full_outer").select(
        "sale_id",
        F.when(F.col("_header").isNull(), "no_header").when(F.col("line_count").isNull(), "no_lines").otherwise("differs").alias("status"),
        "sale_date",
        "total_amount",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("line_total", nothing).alias("line_total"),
    )
    difference = (F.coalesce(F.col("total_amount").cast(MONEY_SUM), nothing) - F.col("line_total")).cast(MONEY_SUM)
    return both.withColumn("difference", difference).where((F.col("status") != "differs") | (F.col("difference") != 0))


RECONCILE_SALES_SQL = """
WITH l AS (SELECT sale_id, count(*) AS n, sum(subtotal) AS total FROM sale_items GROUP BY 1)
SELECT coalesce(h.sale_id, l.sale_id) AS sale_id,
       CASE WHEN h.sale_id IS NULL THEN 'no_header' WHEN l.sale_id IS NULL THEN 'no_lines' ELSE 'differs' END AS status,
       h.sale_date, h.total_amount, CAST(coalesce(n, 0) AS BIGINT) AS line_count, CAST(coalesce(total, 0) AS DECIMAL(20,2)) AS line_total,
       CAST(coalesce(h.total_amount, 0) - coalesce(total, 0) AS DECIMAL(20,2)) AS difference
FROM sale_headers h FULL JOIN l ON h.sale_id = l.sale_id
WHERE h.sale_id IS NULL OR l.sale_id IS NULL OR h.total_amount <> total
"""


def undercharged_lines(t: ShopTables, share: float | Decimal = Decimal("0.75")) -> DataFrame:
    """Lines charged less than ``share`` of the product's usual price in the month of the sale.

    The usual price is the lower median of the month's unit prices. Lines are counted per price first, so a product
    with very many lines is a few rows where its prices are ranked.
    """
    headers = t.sale_headers.select("sale_id", "user_id", "sale_date")
    month = F.trunc(F.col("sale_date").cast("date"), "month")
    lines = t.sale_items.where("quantity >= 1").join(headers, "sale_id").withColumn("_month", month)
    priced = lines.withColumn("_price", F.round(F.col("subtotal") / F.col("quantity").cast("decimal(10,0)"), 2).cast(MONEY))
    group = Window.partitionBy("product_id", "_month")
    counts = priced.groupBy("product_id", "_month", "_price").agg(F.count(F.lit(1)).alias("_n"))
    reached = counts.withColumn("_up_to", F.sum("_n").over(group.orderBy("_price"))).withColumn("_all", F.sum("_n").over(group))
    usual = reached.where("2 * _up_to >= _all").groupBy("product_id", "_month").agg(F.min("_price").alias("usual_price"))
    full = F.col("usual_price") * F.col("quantity").cast("decimal(10,0)")
    return (
        lines.join(usual, ["product_id", "_month"])
        .where(F.col("subtotal") < full * F.lit(Decimal(str(share))))
        .select(
            "sale_item_id", "sale_id", "user_id", "sale_date", "product_id", "quantity", "subtotal", "usual_price",
            (full - F.col("subtotal")).cast(MONEY_SUM).alias("shortfall"),
        )
    )


UNDERCHARGED_LINES_SQL = """
WITH l AS (
  SELECT i.*, h.user_id, h.sale_date, date_trunc('month', h.sale_date) AS month,
         CAST(sign(i.subtotal) * floor((abs(i.subtotal) * 200 + i.quantity) / (2 * i.quantity)) / 100 AS DECIMAL(10,2)) AS price
  FROM sale_items i JOIN sale_headers h USING (sale_id) WHERE i.quantity >= 1),
u AS (SELECT product_id, month, quantile_disc(price, 0.5) AS usual_price FROM l GROUP BY 1, 2)
SELECT sale_item_id, sale_id, user_id, sale_date, product_id, quantity, subtotal, usual_price,
       CAST(usual_price * quantity - subtotal AS DECIMAL(20,2)) AS shortfall
FROM l JOIN u USING (product_id, month) WHERE subtotal < 0.75 * usual_price * quantity
"""
