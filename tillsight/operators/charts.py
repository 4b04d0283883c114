"""Chart rows and chart documents.

Chart inputs are bounded results (a 30- or 60-day series, a top-k), so
turning them into parallel arrays with ``collect_list`` gathers a fixed
number of rows, never a table. Arrays are built from one sorted list of
structs, which keeps every column aligned and null elements in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.formats import day_label
from tillsight.operators import forecast as fc
from tillsight.operators import inventory as inv
from tillsight.operators import sales
from tillsight.operators.calendar import fill_calendar
from tillsight.operators.filters import ReportFilter
from tillsight.schema import MONEY_SUM
from tillsight.sources.tables import ShopTables


def parallel_arrays(df: DataFrame, order: list[Column], columns: dict[str, Column]) -> DataFrame:
    """One row with one array per output key, elements in ``order``.

    ``df`` must be bounded (a chart's rows).
    """
    ranked = df.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    fields = [F.col("_pos")] + [c.alias(f"_c{i}") for i, c in enumerate(columns.values())]
    rows = F.array_sort(F.collect_list(F.struct(*fields)))
    collected = ranked.agg(rows.alias("_rows"))
    return collected.select(*[F.transform("_rows", _field(f"_c{i}")).alias(key) for i, key in enumerate(columns)])


def _field(name: str):
    return lambda element: element[name]


def chart_payload(df: DataFrame, order: list[Column], columns: dict[str, Column], chart_type: str) -> DataFrame:
    """``type, payload``: the chart's arrays as one JSON object."""
    arrays = parallel_arrays(df, order, columns)
    return arrays.select(
        F.lit(chart_type).alias("type"),
        F.to_json(F.struct(*[F.col(k) for k in columns]), {"ignoreNullFields": "false"}).alias("payload"),
    )


def with_placeholder(rows: DataFrame, label: str, value: Column) -> DataFrame:
    """``rows``, or one ``(null, label, value)`` row when ``rows`` is empty."""
    count = rows.agg(F.count(F.lit(1)).alias("_n"))
    placeholder = count.where(F.col("_n") == 0).select(
        F.lit(None).cast("bigint").alias("product_id"), F.lit(label).alias("label"), value.alias("value")
    )
    return rows.unionByName(placeholder)


def low_stock_chart(t: ShopTables, threshold: int = 10, k: int = 5) -> DataFrame:
    """Low-stock rows as (product_id, label, value), or a 'Well Stocked' placeholder."""
    rows = sales.low_stock_products(t, threshold, k).select(
        "product_id", F.col("name").alias("label"), F.col("quantity").cast("bigint").alias("value")
    )
    return with_placeholder(rows, "Well Stocked", F.lit(100).cast("bigint"))


LOW_STOCK_CHART_SQL = """
WITH r AS (SELECT product_id, name AS label, CAST(quantity AS BIGINT) AS value FROM inventory
           WHERE quantity < 10 ORDER BY quantity, product_id LIMIT 5)
SELECT * FROM r
UNION ALL SELECT NULL, 'Well Stocked', 100 WHERE (SELECT count(*) FROM r) = 0
"""


def revenue_distribution_chart(t: ShopTables, as_of: dt.date, days: int = 30, k: int = 5) -> DataFrame:
    """Top-revenue rows as (product_id, label, value), or a 'No Sales' placeholder."""
    return _revenue_rows(sales.revenue_distribution(t, as_of, days, k))


def _revenue_rows(top: DataFrame) -> DataFrame:
    rows = top.select(
        "product_id", F.col("name").alias("label"), F.col("revenue").alias("value")
    )
    return with_placeholder(rows, "No Sales", F.lit(100).cast(MONEY_SUM))


REVENUE_DISTRIBUTION_CHART_SQL = """
WITH r AS (
  SELECT i.product_id, p.name AS label, CAST(sum(i.subtotal) AS DECIMAL(20,2)) AS value
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  JOIN inventory p ON p.product_id = i.product_id
  WHERE h.sale_date >= TIMESTAMP '2024-05-31' AND h.sale_date < TIMESTAMP '2024-07-01'
  GROUP BY i.product_id, p.name ORDER BY value DESC, i.product_id LIMIT 5)
SELECT * FROM r
UNION ALL SELECT NULL, 'No Sales', CAST(100 AS DECIMAL(20,2)) WHERE (SELECT count(*) FROM r) = 0
"""


def history_series(t: ShopTables, as_of: dt.date, days: int = 90, by: tuple[str, ...] = ()) -> DataFrame:
    """The forecast's input: daily sale counts over the trailing window."""
    return sales.daily_history(t.sales_in_days(as_of - dt.timedelta(days=days), as_of), as_of, days, by)


def forecast_timeline(t: ShopTables, as_of: dt.date, series: DataFrame | None = None) -> DataFrame:
    """30 days of actual counts before ``as_of``, then 30 forecast days after it.

    Day ``as_of`` itself is absent. ``series`` defaults to the 90-day history.
    """
    history = sales.daily_sales(t, as_of).select(
        "day", "label", F.col("sales_count").alias("historical"), F.lit(None).cast("bigint").alias("forecast")
    )
    fitted = series if series is not None else history_series(t, as_of)
    ahead = fc.sales_forecast(fitted, as_of).select(
        "day", day_label("day").alias("label"), F.lit(None).cast("bigint").alias("historical"), "forecast"
    )
    return history.unionByName(ahead).orderBy("day")


def timeline_from_daily(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """The timeline from a sparse daily (day, sales_count) table of any span."""
    first, last = as_of - dt.timedelta(days=30), as_of - dt.timedelta(days=1)
    recent = daily.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last))).select("day", "sales_count")
    history = fill_calendar(recent, first, last, {"sales_count": 0}).select(
        "day", "label", F.col("sales_count").cast("bigint").alias("historical"), F.lit(None).cast("bigint").alias("forecast")
    )
    window = daily.where(
        (F.col("day") >= F.lit(as_of - dt.timedelta(days=90))) & (F.col("day") <= F.lit(as_of))
    ).select("day", "sales_count")
    ahead = fc.sales_forecast(window, as_of).select(
        "day", day_label("day").alias("label"), F.lit(None).cast("bigint").alias("historical"), "forecast"
    )
    return history.unionByName(ahead).orderBy("day")


def chart_documents(
    t: ShopTables, as_of: dt.date, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The six chart documents, one row per chart type.

    ``materialize`` is applied to the recent totals per product, from which three of the charts are drawn.
    """
    totals = (materialize or (lambda df: df))(inv.window_totals(t, as_of))
    recent = totals.where(F.col("sold_30").isNotNull())
    daily = sales.daily_sales(t, as_of)
    top = sales.rank_products(recent.select("product_id", F.col("sold_30").alias("units")), t, "units", 5)
    timeline = forecast_timeline(t, as_of)
    stock = inv.inventory_forecast(t, as_of, windowed=totals)
    low = low_stock_chart(t)
    revenue = _revenue_rows(sales.rank_products(recent.select("product_id", F.col("revenue_30").alias("revenue")), t, "revenue", 5))
    docs = [
        chart_payload(daily, [F.col("day")], {"labels": F.col("label"), "sales_count": F.col("sales_count"),
                                              "revenue": F.col("revenue")}, "sales_revenue"),
        chart_payload(top, [F.col("units").desc(), F.col("product_id")],
                      {"labels": F.col("name"), "units": F.col("units")}, "top_products"),
        chart_payload(timeline, [F.col("day")], {"labels": F.col("label"), "historical": F.col("historical"),
                                                 "forecast": F.col("forecast")}, "sales_forecast"),
        chart_payload(stock, [F.col("quantity"), F.col("product_id")],
                      {"labels": F.col("name"), "current_stock": F.col("quantity"),
                       "days_until_empty": F.col("days_until_empty"), "stock_status": F.col("stock_status"),
                       "consumption_trends": F.col("consumption_trend")}, "inventory_forecast"),
        chart_payload(low, [F.col("value"), F.col("product_id")],
                      {"labels": F.col("label"), "values": F.col("value")}, "low_stock"),
        chart_payload(revenue, [F.col("value").desc(), F.col("product_id")],
                      {"labels": F.col("label"), "values": F.col("value")}, "revenue_distribution"),
    ]
    out = docs[0]
    for d in docs[1:]:
        out = out.unionByName(d)
    return out


def summary_payload(t: ShopTables, flt: ReportFilter, as_of: dt.date) -> DataFrame:
    """One row: the filtered daily series, filtered top products and top stock as arrays."""
    daily = parallel_arrays(
        sales.daily_sales_filtered(t, flt, as_of), [F.col("day")],
        {"labels": F.col("label"), "counts": F.col("sales_count"), "revenue": F.col("revenue")},
    )
    top = parallel_arrays(
        sales.top_products_filtered(t, flt, as_of), [F.col("units").desc(), F.col("product_id")],
        {"labels": F.col("name"), "units": F.col("units")},
    )
    stock = parallel_arrays(
        sales.top_stock(t, 10),
        [F.col("quantity").desc(), F.lower("name").asc_nulls_first(), F.col("product_id")],
        {"labels": F.col("name"), "stock": F.col("quantity")},
    )
    return (
        daily.select(F.struct("labels", "counts", "revenue").alias("sales"))
        .crossJoin(top.select(F.struct("labels", "units").alias("top_products")))
        .crossJoin(stock.select(F.struct("labels", "stock").alias("inventory")))
    )


# The forecast chart for 2024-06-30: zero-filled counts for 2024-05-31 to
# 2024-06-29, then the seasonal forecast for 2024-07-01 to 2024-07-30.
SALES_FORECAST_TIMELINE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-05-31', DATE '2024-06-30', INTERVAL 1 DAY) t(d)
), agg AS (
  SELECT CAST(sale_date AS DATE) AS day, count(*) AS n FROM sale_headers
  WHERE sale_date >= TIMESTAMP '2024-05-31' AND sale_date < TIMESTAMP '2024-06-30' GROUP BY 1
), f AS (""" + fc.SALES_FORECAST_SQL.replace("ORDER BY steps.h", "") + """)
SELECT days.day, strftime(days.day, '%b %-d') AS label, CAST(coalesce(agg.n, 0) AS BIGINT) AS historical,
       CAST(NULL AS BIGINT) AS forecast
FROM days LEFT JOIN agg USING (day)
UNION ALL
SELECT day, strftime(day, '%b %-d'), CAST(NULL AS BIGINT), forecast FROM f
ORDER BY 1
"""
