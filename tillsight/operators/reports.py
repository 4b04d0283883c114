"""Printable reports as tables: formatted lines, report totals and a caption.

Totals are a one-row aggregate crossed onto every line; a single row is the
only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.formats import REPORT_DATE, report_datetime, money_text
from tillsight.operators import inventory as inv
from tillsight.operators import sales
from tillsight.operators.filters import NO_FILTER, ReportFilter
from tillsight.sources.tables import ShopTables


def report_caption(t: ShopTables, flt: ReportFilter) -> DataFrame:
    """One row, ``caption``: the active filters as 'From: … | To: … | Product: … | Cashier: …'.

    Ids are resolved to names; no filter gives an empty caption.
    """
    row = t.inventory.sparkSession.range(1)
    parts = []
    if flt.date_from is not None:
        parts.append(F.concat(F.lit("From: "), F.date_format(F.lit(flt.date_from), REPORT_DATE)))
    if flt.date_to is not None:
        parts.append(F.concat(F.lit("To: "), F.date_format(F.lit(flt.date_to), REPORT_DATE)))
    if flt.product_id is not None:
        name = t.inventory.where(F.col("product_id") == F.lit(flt.product_id)).agg(F.max("name").alias("_product"))
        row = row.crossJoin(name)
        parts.append(F.concat(F.lit("Product: "), F.coalesce(F.col("_product"), F.lit(""))))
    if flt.user_id is not None:
        name = t.staff.where(F.col("user_id") == F.lit(flt.user_id)).agg(F.max("name").alias("_cashier"))
        row = row.crossJoin(name)
        parts.append(F.concat(F.lit("Cashier: "), F.coalesce(F.col("_cashier"), F.lit(""))))
    caption = F.concat_ws(" | ", *parts) if parts else F.lit("")
    return row.select(caption.alias("caption"))


def sales_report_display(t: ShopTables, flt: ReportFilter = NO_FILTER) -> DataFrame:
    """The sales report with formatted dates and money, totals and caption; formatted after sorting, so that less is moved."""
    lines = sales.report_lines_to_sort(t, flt)
    totals = sales.sales_report_totals(t, flt)
    head = F.broadcast(totals.crossJoin(report_caption(t, flt)))
    return (
        lines.crossJoin(head)
        .orderBy(*sales.newest_first())
        .select(
            "sale_id",
            "sale_item_id",
            report_datetime("sale_date").alias("date_text"),
            "cashier",
            "product",
            "quantity",
            money_text("subtotal").alias("subtotal_text"),
            money_text("total_amount").alias("total_text"),
            "total_sales",
            money_text("total_revenue").alias("total_revenue_text"),
            "total_units",
            "caption",
        )
    )


def inventory_report_display(t: ShopTables) -> DataFrame:
    """The inventory report with formatted money, stock flag and totals."""
    rows = inv.inventory_valuation(t)
    totals = F.broadcast(inv.inventory_totals(t).withColumnRenamed("total_value", "_report_value"))
    return (
        rows.crossJoin(totals)
        .select(
            "product_id",
            "name",
            "description",
            money_text("price").alias("price_text"),
            "quantity",
            money_text("total_value").alias("value_text"),
            "stock_flag",
            "total_products",
            money_text("_report_value").alias("total_value_text"),
            "low_stock",
        )
        .orderBy(F.lower("name").asc_nulls_first(), "product_id")
    )


# Reference SQL for the unfiltered printable reports.

SALES_REPORT_DISPLAY_SQL = """
WITH r AS (
  SELECT h.sale_id, i.sale_item_id, h.sale_date, s.name AS cashier, p.name AS product,
         i.quantity, i.subtotal, h.total_amount
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  JOIN staff s ON s.user_id = h.user_id JOIN inventory p ON p.product_id = i.product_id
), tot AS (
  SELECT CAST(count(DISTINCT sale_id) AS BIGINT) AS total_sales, coalesce(sum(subtotal), 0) AS rev,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units FROM r
)
SELECT sale_id, sale_item_id, strftime(sale_date, '%b %-d, %Y %-I:%M %p') AS date_text, cashier, product, quantity,
       '$' || format('{:,.2f}', CAST(subtotal AS DOUBLE)) AS subtotal_text,
       '$' || format('{:,.2f}', CAST(total_amount AS DOUBLE)) AS total_text,
       total_sales, '$' || format('{:,.2f}', CAST(rev AS DOUBLE)) AS total_revenue_text, total_units, '' AS caption
FROM r CROSS JOIN tot
ORDER BY sale_date DESC, sale_id, sale_item_id
"""

INVENTORY_REPORT_DISPLAY_SQL = """
WITH tot AS (
  SELECT CAST(count(*) AS BIGINT) AS total_products, coalesce(sum(price * quantity), 0) AS val,
         CAST(count(*) FILTER (WHERE quantity < 10) AS BIGINT) AS low_stock FROM inventory
)
SELECT product_id, name, description, '$' || format('{:,.2f}', CAST(price AS DOUBLE)) AS price_text, quantity,
       '$' || format('{:,.2f}', CAST(price * quantity AS DOUBLE)) AS value_text,
       CASE WHEN quantity = 0 THEN 'out-of-stock' WHEN quantity < 10 THEN 'low-stock' ELSE '' END AS stock_flag,
       total_products, '$' || format('{:,.2f}', CAST(val AS DOUBLE)) AS total_value_text, low_stock
FROM inventory CROSS JOIN tot
ORDER BY lower(name) NULLS FIRST, product_id
"""
