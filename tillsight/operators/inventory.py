"""Inventory analytics: consumption, stock status, depletion and valuation.

Units sold are summed per product before they meet the catalogue. All-time
units come from a plain aggregate of the lines (combined map-side, so no line
is shuffled); windowed units need the sale date and join the lines to the
headers of the 90-day window only. When only ``k`` products are wanted they
are chosen from the catalogue first and the lines are cut to those ids with a
broadcast of at most ``k`` keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.text import name_key
from tillsight.schema import MONEY_SUM
from tillsight.sources.tables import ShopTables

WINDOWS = (7, 30, 90)


def window_totals(t: ShopTables, as_of: dt.date, products: DataFrame | None = None) -> DataFrame:
    """Units per product sold in the trailing 7, 30 and 90 days, and the revenue of the last 30; null where none.

    ``products``, if given, must be few.
    """
    recent = t.lines_in_days(as_of - dt.timedelta(days=max(WINDOWS)), as_of, with_day=True)
    if products is not None:
        recent = recent.join(F.broadcast(products.select("product_id")), "product_id", "left_semi")

    def within(n: int, column: str) -> Column:
        return F.sum(F.when(F.col("day") >= F.lit(as_of - dt.timedelta(days=n)), F.col(column)))

    return recent.groupBy("product_id").agg(
        *[within(n, "quantity").cast("bigint").alias(f"sold_{n}") for n in WINDOWS],
        within(30, "subtotal").cast(MONEY_SUM).alias("revenue_30"),
    )


def _consumption(t: ShopTables, as_of: dt.date, products: DataFrame, few: bool, windowed: DataFrame | None = None) -> DataFrame:
    lines = t.sale_items.select("sale_id", "product_id", "quantity")
    if few:
        lines = lines.join(F.broadcast(products.select("product_id")), "product_id", "left_semi")
    sold_all = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("sold_all"))
    if windowed is None:
        windowed = window_totals(t, as_of, products if few else None)
    windowed = windowed.select("product_id", *[f"sold_{n}" for n in WINDOWS])
    out = products.join(sold_all, "product_id", "left").join(windowed, "product_id", "left")
    for n in WINDOWS:
        out = out.withColumn(f"sold_{n}", F.coalesce(F.col(f"sold_{n}"), F.lit(0)).cast("bigint"))
    return out.withColumn("sold_all", F.coalesce(F.col("sold_all"), F.lit(0)).cast("bigint"))


def product_consumption(t: ShopTables, as_of: dt.date) -> DataFrame:
    """Units per product over the trailing 7, 30, 90 days and all time, with rates."""
    base = _consumption(t, as_of, t.inventory.select("product_id"), few=False)
    return base.select(
        "product_id",
        *[f"sold_{n}" for n in WINDOWS],
        "sold_all",
        *[(F.col(f"sold_{n}") / F.lit(float(n))).alias(f"rate_{n}") for n in WINDOWS],
    )


PRODUCT_CONSUMPTION_SQL = """
WITH w AS (
  SELECT i.product_id,
    sum(i.quantity) FILTER (WHERE h.sale_date >= TIMESTAMP '2024-06-23') AS s7,
    sum(i.quantity) FILTER (WHERE h.sale_date >= TIMESTAMP '2024-05-31') AS s30,
    sum(i.quantity) AS s90
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  WHERE h.sale_date >= TIMESTAMP '2024-04-01' AND h.sale_date < TIMESTAMP '2024-07-01'
  GROUP BY 1
), a AS (SELECT product_id, sum(quantity) AS sa FROM sale_items GROUP BY 1)
SELECT p.product_id, CAST(coalesce(s7, 0) AS BIGINT) AS sold_7, CAST(coalesce(s30, 0) AS BIGINT) AS sold_30,
       CAST(coalesce(s90, 0) AS BIGINT) AS sold_90, CAST(coalesce(sa, 0) AS BIGINT) AS sold_all,
       coalesce(s7, 0) / 7.0 AS rate_7, coalesce(s30, 0) / 30.0 AS rate_30, coalesce(s90, 0) / 90.0 AS rate_90
FROM inventory p LEFT JOIN w USING (product_id) LEFT JOIN a USING (product_id)
"""


def _round_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero, in exact integers.

    ``denominator`` must be positive.
    """
    a, b = numerator.cast("bigint"), denominator.cast("bigint")
    up = F.call_function("div", F.lit(2) * F.abs(a) + b, F.lit(2) * b)
    return F.when(a >= 0, up).otherwise(-up).cast("bigint")


def stock_status(quantity: Column, sold_all: Column, low: int = 10, medium: int = 50) -> Column:
    """First match wins: never sold, out of stock, low, medium, well stocked."""
    return (
        F.when(sold_all == 0, F.lit("No Sales"))
        .when(quantity == 0, F.lit("Out of Stock"))
        .when(quantity < low, F.lit("Low Stock"))
        .when(quantity < medium, F.lit("Medium Stock"))
        .otherwise(F.lit("Well Stocked"))
    )


def days_until_empty(quantity: Column, sold_7: Column, sold_30: Column) -> Column:
    """Stock over the 7-day rate, else the 30-day rate; 999 or 0 without either.

    999 is a sentinel for "in stock, not selling": real results may exceed
    it or be negative.
    """
    return (
        F.when(sold_7 > 0, _round_ratio(quantity.cast("bigint") * 7, sold_7))
        .when(sold_30 > 0, _round_ratio(quantity.cast("bigint") * 30, sold_30))
        .when(quantity > 0, F.lit(999).cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
    )


def consumption_trend(sold_7: Column, sold_30: Column) -> Column:
    """Weekly rate against monthly rate, compared exactly in integers.

    rate7 > 1.2 rate30 is 25 sold_7 > 7 sold_30; rate7 < 0.8 rate30 is
    75 sold_7 < 14 sold_30.
    """
    return (
        F.when((sold_7 == 0) & (sold_30 == 0), F.lit("No Sales"))
        .when(F.lit(25) * sold_7 > F.lit(7) * sold_30, F.lit("Increasing"))
        .when(F.lit(75) * sold_7 < F.lit(14) * sold_30, F.lit("Decreasing"))
        .otherwise(F.lit("Stable"))
    )


def _forecast_columns(df: DataFrame) -> DataFrame:
    q, s7, s30 = F.col("quantity"), F.col("sold_7"), F.col("sold_30")
    return df.select(
        "product_id", "name", "quantity", "sold_7", "sold_30", "sold_90",
        stock_status(q, F.col("sold_all")).alias("stock_status"),
        days_until_empty(q, s7, s30).alias("days_until_empty"),
        consumption_trend(s7, s30).alias("consumption_trend"),
    )


def inventory_forecast(t: ShopTables, as_of: dt.date, k: int | None = 8, windowed: DataFrame | None = None) -> DataFrame:
    """Status, days until empty and trend for the ``k`` lowest-stock products.

    ``k=None`` covers the whole catalogue. ``windowed`` takes :func:`window_totals` where they are at hand.
    """
    products = t.inventory.select("product_id", "name", "quantity")
    if k is None:
        return _forecast_columns(_consumption(t, as_of, products, few=False, windowed=windowed))
    lowest = products.orderBy("quantity", "product_id").limit(k)
    return _forecast_columns(_consumption(t, as_of, lowest, few=True, windowed=windowed)).orderBy("quantity", "product_id")


INVENTORY_FORECAST_ALL_SQL = """
WITH w AS (
  SELECT i.product_id,
    sum(i.quantity) FILTER (WHERE h.sale_date >= TIMESTAMP '2024-06-23') AS s7,
    sum(i.quantity) FILTER (WHERE h.sale_date >= TIMESTAMP '2024-05-31') AS s30,
    sum(i.quantity) AS s90
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  WHERE h.sale_date >= TIMESTAMP '2024-04-01' AND h.sale_date < TIMESTAMP '2024-07-01'
  GROUP BY 1
), a AS (SELECT product_id, sum(quantity) AS sa FROM sale_items GROUP BY 1),
c AS (
  SELECT p.product_id, p.name, p.quantity, CAST(coalesce(s7, 0) AS BIGINT) AS sold_7,
         CAST(coalesce(s30, 0) AS BIGINT) AS sold_30, CAST(coalesce(s90, 0) AS BIGINT) AS sold_90,
         coalesce(sa, 0) AS sold_all
  FROM inventory p LEFT JOIN w USING (product_id) LEFT JOIN a USING (product_id)
)
SELECT product_id, name, quantity, sold_7, sold_30, sold_90,
  CASE WHEN sold_all = 0 THEN 'No Sales' WHEN quantity = 0 THEN 'Out of Stock'
       WHEN quantity < 10 THEN 'Low Stock' WHEN quantity < 50 THEN 'Medium Stock' ELSE 'Well Stocked' END AS stock_status,
  CAST(CASE WHEN sold_7 > 0 THEN round(CAST(quantity AS DECIMAL(38,0)) * 7 / sold_7)
       WHEN sold_30 > 0 THEN round(CAST(quantity AS DECIMAL(38,0)) * 30 / sold_30)
       WHEN quantity > 0 THEN 999 ELSE 0 END AS BIGINT) AS days_until_empty,
  CASE WHEN sold_7 = 0 AND sold_30 = 0 THEN 'No Sales' WHEN 25 * sold_7 > 7 * sold_30 THEN 'Increasing'
       WHEN 75 * sold_7 < 14 * sold_30 THEN 'Decreasing' ELSE 'Stable' END AS consumption_trend
FROM c
"""

INVENTORY_FORECAST_SQL = (
    "SELECT * FROM (" + INVENTORY_FORECAST_ALL_SQL + ") x ORDER BY quantity, product_id LIMIT 8"
)


def inventory_valuation(t: ShopTables) -> DataFrame:
    """Every product with stock value and stock flag, by name ignoring case."""
    q = F.col("quantity")
    return t.inventory.select(
        "product_id", "name", "description", "price", "quantity",
        (F.col("price") * q).cast(MONEY_SUM).alias("total_value"),
        F.when(q == 0, F.lit("out-of-stock")).when(q < 10, F.lit("low-stock")).otherwise(F.lit("")).alias("stock_flag"),
        (q < 10).alias("is_low"),
    ).orderBy(name_key("name").asc_nulls_first(), "product_id")


INVENTORY_VALUATION_SQL = """
SELECT product_id, name, description, price, quantity,
       CAST(price * quantity AS DECIMAL(20,2)) AS total_value,
       CASE WHEN quantity = 0 THEN 'out-of-stock' WHEN quantity < 10 THEN 'low-stock' ELSE '' END AS stock_flag,
       quantity < 10 AS is_low
FROM inventory ORDER BY lower(name) NULLS FIRST, product_id
"""


def inventory_totals(t: ShopTables) -> DataFrame:
    """Product count, total stock value and low-stock count."""
    return t.inventory.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0)).cast(MONEY_SUM).alias("total_value"),
        F.count_if(F.col("quantity") < 10).alias("low_stock"),
    )


INVENTORY_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_products,
       CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(20,2)) AS total_value,
       CAST(count(*) FILTER (WHERE quantity < 10) AS BIGINT) AS low_stock
FROM inventory
"""
