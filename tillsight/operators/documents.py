"""Whole pages as documents: one row holds all that a page shows, formatted as shown."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.formats import list_datetime, money_text, receipt_datetime, recent_datetime
from tillsight.operators import sales
from tillsight.sources.tables import ShopTables


def _rows_in_order(df: DataFrame, order: list[Column], array: str, /, **fields: Column) -> DataFrame:
    """One row with an array of the rows of ``df``, a result of a few rows."""
    placed = df.select(F.row_number().over(Window.orderBy(*order)).alias("_at"), F.struct(*[c.alias(n) for n, c in fields.items()]).alias("_row"))
    return placed.agg(F.transform(F.array_sort(F.collect_list(F.struct("_at", "_row"))), lambda x: x["_row"]).alias(array))


def dashboard_document(t: ShopTables, as_of: dt.date) -> DataFrame:
    """The dashboard as one row: headline figures, the newest sales and the products lowest in stock."""
    recent = _rows_in_order(
        sales.recent_sales(t),
        [F.col("sale_date").desc(), F.col("sale_id")],
        "recent_sales",
        sale_id=F.col("sale_id"),
        cashier=F.col("cashier_name"),
        date_text=recent_datetime("sale_date"),
        total_text=money_text("total_amount"),
    )
    low = _rows_in_order(
        sales.low_stock_products(t),
        [F.col("quantity"), F.col("product_id")],
        "low_stock_products",
        product_id=F.col("product_id"),
        name=F.col("name"),
        price_text=money_text("price"),
        quantity=F.col("quantity"),
    )
    figures = sales.dashboard_kpis(t, as_of).withColumns({c: money_text(c) for c in ("today_revenue", "total_revenue")})
    return figures.crossJoin(recent).crossJoin(low)


DASHBOARD_DOCUMENT_SQL = f"""
WITH k AS ({sales.DASHBOARD_KPIS_SQL}), r AS ({sales.RECENT_SALES_SQL}), l AS ({sales.LOW_STOCK_PRODUCTS_SQL})
SELECT today_sales, format('${{:,.2f}}', CAST(today_revenue AS DOUBLE)) AS today_revenue,
       format('${{:,.2f}}', CAST(total_revenue AS DOUBLE)) AS total_revenue, low_stock, total_products,
       (SELECT list({{'sale_id': sale_id, 'cashier': cashier_name, 'date_text': strftime(sale_date, '%b %-d, %-I:%M %p'),
                     'total_text': format('${{:,.2f}}', CAST(total_amount AS DOUBLE))}} ORDER BY sale_date DESC, sale_id) FROM r) AS recent_sales,
       (SELECT list({{'product_id': product_id, 'name': name, 'price_text': format('${{:,.2f}}', CAST(price AS DOUBLE)),
                     'quantity': quantity}} ORDER BY quantity, product_id) FROM l) AS low_stock_products
FROM k
"""


def sales_documents(t: ShopTables) -> DataFrame:
    """Every sale of a cashier in staff as the sales list shows it, with its receipt.

    Lines are gathered per sale after the join to the catalogue, so only the
    text of one receipt ever meets in a row. A sale without lines has an empty
    array; a line of a missing product has no name and no price.
    """
    products = t.inventory.select("product_id", F.col("name").alias("product"), money_text("price").alias("unit_price"))
    line = F.struct("sale_item_id", "product", "unit_price", "quantity", money_text("subtotal").alias("subtotal"))
    receipts = t.sale_items.join(products, "product_id", "left").groupBy("sale_id").agg(F.array_sort(F.collect_list(line)).alias("_lines"))
    shown = F.transform("_lines", lambda x: F.struct(x["product"].alias("product"), x["unit_price"].alias("unit_price"), x["quantity"].alias("quantity"), x["subtotal"].alias("subtotal")))
    return (
        sales.sales_with_cashier(t, sort=False)
        .join(receipts, "sale_id", "left")
        .select(
            "sale_id",
            list_datetime("sale_date").alias("list_date"),
            receipt_datetime("sale_date").alias("receipt_date"),
            F.col("cashier_name").alias("cashier"),
            money_text("total_amount").alias("total_text"),
            F.coalesce(shown, F.array().cast("array<struct<product:string,unit_price:string,quantity:int,subtotal:string>>")).alias("lines"),
        )
    )


SALES_DOCUMENTS_SQL = """
WITH l AS (
  SELECT i.sale_id, list({'product': p.name, 'unit_price': format('${:,.2f}', CAST(p.price AS DOUBLE)), 'quantity': i.quantity,
                          'subtotal': format('${:,.2f}', CAST(i.subtotal AS DOUBLE))} ORDER BY i.sale_item_id) AS lines
  FROM sale_items i LEFT JOIN inventory p USING (product_id) GROUP BY 1)
SELECT h.sale_id, strftime(h.sale_date, '%Y-%m-%d %H:%M') AS list_date, strftime(h.sale_date, '%B %-d, %Y %-I:%M %p') AS receipt_date,
       s.name AS cashier, format('${:,.2f}', CAST(h.total_amount AS DOUBLE)) AS total_text, coalesce(l.lines, []) AS lines
FROM sale_headers h JOIN staff s USING (user_id) LEFT JOIN l USING (sale_id)
"""
