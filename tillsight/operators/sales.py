"""Sales joins, aggregations and rankings.

Trailing windows run from midnight of ``as_of - days`` to before midnight of
``as_of + 1``. Aggregations over lines happen before the join to the
catalogue, so the shuffle carries one partial sum per product and task rather
than every line, and a hot product is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import sizes
from tillsight.functions.dates import day_range, trailing_window
from tillsight.functions.text import name_key
from tillsight.operators.calendar import fill_calendar
from tillsight.operators.filters import NO_FILTER, ReportFilter, summary_range
from tillsight.schema import MONEY_SUM
from tillsight.sources.tables import ShopTables

SALE_COLUMNS = ["sale_id", "user_id", "sale_date", "total_amount"]


def _money_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def _cashiers(t: ShopTables) -> DataFrame:
    return t.staff.select("user_id", F.col("name").alias("cashier_name"))


def sales_with_cashier(t: ShopTables, sort: bool = True, headers: DataFrame | None = None) -> DataFrame:
    """Every sale whose cashier is in staff, with ``cashier_name``, newest first.

    ``headers`` narrows the sales (for example to a day range).
    """
    headers = t.sale_headers if headers is None else headers
    out = headers.select(*SALE_COLUMNS).join(_cashiers(t), "user_id").select(
        *SALE_COLUMNS, "cashier_name"
    )
    return out.orderBy(F.col("sale_date").desc(), "sale_id") if sort else out


SALES_WITH_CASHIER_SQL = """
SELECT h.sale_id, h.user_id, h.sale_date, h.total_amount, s.name AS cashier_name
FROM sale_headers h JOIN staff s ON s.user_id = h.user_id
ORDER BY h.sale_date DESC, h.sale_id
"""


def recent_sales(t: ShopTables, k: int = 5) -> DataFrame:
    """The ``k`` newest sales with their cashier's name."""
    return (
        sales_with_cashier(t, sort=False)
        .orderBy(F.col("sale_date").desc(), "sale_id")
        .limit(k)
        .select("sale_id", "sale_date", "total_amount", "cashier_name")
    )


RECENT_SALES_SQL = """
SELECT h.sale_id, h.sale_date, h.total_amount, s.name AS cashier_name
FROM sale_headers h JOIN staff s ON s.user_id = h.user_id
ORDER BY h.sale_date DESC, h.sale_id LIMIT 5
"""


def sale_receipt(t: ShopTables, sale_ids: list[int] | DataFrame | None = None) -> DataFrame:
    """Receipt rows: header with cashier, and each line with today's name and price.

    A sale without lines keeps one row with null line columns. ``sale_ids``
    is a list or a one-column DataFrame of ids; ``None`` means every sale.
    """
    headers = sales_with_cashier(t, sort=False)
    if sale_ids is not None:
        if isinstance(sale_ids, DataFrame):
            keys = sale_ids.select(F.col(sale_ids.columns[0]).cast("bigint").alias("sale_id"))
            headers = headers.join(keys, "sale_id", "left_semi")
        else:
            headers = headers.where(F.col("sale_id").isin([int(i) for i in sale_ids]))
    products = t.inventory.select(
        "product_id", F.col("name").alias("product_name"), F.col("price").alias("unit_price")
    )
    lines = t.sale_items.select("sale_item_id", "sale_id", "product_id", "quantity", "subtotal").join(
        products, "product_id", "left"
    )
    return headers.join(lines, "sale_id", "left").select(
        "sale_id", "sale_date", "total_amount", "cashier_name",
        "sale_item_id", "product_id", "product_name", "unit_price", "quantity", "subtotal",
    )


SALE_RECEIPT_SQL = """
SELECT h.sale_id, h.sale_date, h.total_amount, s.name AS cashier_name,
       i.sale_item_id, i.product_id, p.name AS product_name, p.price AS unit_price,
       i.quantity, i.subtotal
FROM sale_headers h JOIN staff s ON s.user_id = h.user_id
LEFT JOIN sale_items i ON i.sale_id = h.sale_id
LEFT JOIN inventory p ON p.product_id = i.product_id
"""


def sales_containing_product(t: ShopTables, product_id: int = 3) -> DataFrame:
    """Sales with at least one line of ``product_id``, each once."""
    lines = t.sale_items.where(F.col("product_id") == F.lit(product_id)).select("sale_id")
    return t.sale_headers.select(*SALE_COLUMNS).join(lines, "sale_id", "left_semi")


SALES_CONTAINING_PRODUCT_SQL = """
SELECT sale_id, user_id, sale_date, total_amount FROM sale_headers
WHERE sale_id IN (SELECT sale_id FROM sale_items WHERE product_id = 3)
"""


def product_sales_history(t: ShopTables, as_of: dt.date, days: int = 90) -> DataFrame:
    """Every product with all its lines; the sale date only inside the window.

    Lines keep the large side on the left of their joins, so a hot product
    can be split by adaptive skew handling; products without any line come
    from an anti-join against the distinct product ids of the lines (one row
    per product) and carry null line columns. A line outside the window keeps
    its row with a null ``sale_date``.
    """
    recent = t.sales_in_days(as_of - dt.timedelta(days=days), as_of).select("sale_id", "sale_date")
    products = t.inventory.select("product_id", "name", "quantity")
    lines = (
        t.sale_items.select("sale_item_id", "sale_id", "product_id", F.col("quantity").alias("units"))
        .join(products, "product_id")
        .join(recent, "sale_id", "left")
    )
    sold = t.sale_items.select("product_id").distinct()
    unsold = products.join(sold, "product_id", "left_anti").select(
        "product_id", "name", "quantity",
        F.lit(None).cast("bigint").alias("sale_item_id"), F.lit(None).cast("bigint").alias("sale_id"),
        F.lit(None).cast("int").alias("units"), F.lit(None).cast("timestamp_ntz").alias("sale_date"),
    )
    columns = ["product_id", "name", "quantity", "sale_item_id", "sale_id", "units", "sale_date"]
    return lines.select(*columns).unionByName(unsold.select(*columns))


PRODUCT_SALES_HISTORY_SQL = """
SELECT p.product_id, p.name, p.quantity, i.sale_item_id, i.sale_id, i.quantity AS units, h.sale_date
FROM inventory p
LEFT JOIN sale_items i ON i.product_id = p.product_id
LEFT JOIN sale_headers h ON h.sale_id = i.sale_id
  AND h.sale_date >= DATE '2024-06-30' - INTERVAL 90 DAY AND h.sale_date < DATE '2024-07-01'
"""


def distinct_cashiers(t: ShopTables) -> DataFrame:
    """Cashier names with a sale, most recently active first."""
    return (
        sales_with_cashier(t, sort=False)
        .groupBy("cashier_name")
        .agg(F.max("sale_date").alias("last_sale_date"))
        .orderBy(F.col("last_sale_date").desc(), "cashier_name")
    )


DISTINCT_CASHIERS_SQL = """
SELECT s.name AS cashier_name, max(h.sale_date) AS last_sale_date
FROM sale_headers h JOIN staff s ON s.user_id = h.user_id
GROUP BY s.name ORDER BY last_sale_date DESC, cashier_name
"""


def today_sales(t: ShopTables, as_of: dt.date) -> DataFrame:
    """Count and summed header total of sales on day ``as_of``; (0, 0.00) when none."""
    return t.sales_in_days(as_of, as_of).agg(
        F.count(F.lit(1)).alias("today_sales"), _money_sum("total_amount").alias("today_revenue")
    )


def total_revenue(t: ShopTables) -> DataFrame:
    """All-time sum of header totals; 0.00 when there are no sales."""
    return t.sale_headers.agg(_money_sum("total_amount").alias("total_revenue"))


def low_stock_count(t: ShopTables, threshold: int = 10) -> DataFrame:
    """Products under ``threshold`` units, zero and negative stock included."""
    return t.inventory.agg(F.count_if(F.col("quantity") < threshold).alias("low_stock"))


def product_count(t: ShopTables) -> DataFrame:
    """Number of products in the catalogue."""
    return t.inventory.agg(F.count(F.lit(1)).alias("total_products"))


def dashboard_kpis(t: ShopTables, as_of: dt.date) -> DataFrame:
    """Headline figures: one conditional aggregate per table, crossed."""
    today = day_range("sale_date", as_of, as_of)
    sales = t.sale_headers.agg(
        F.count_if(today).alias("today_sales"),
        F.coalesce(F.sum(F.when(today, F.col("total_amount"))), F.lit(0)).cast(MONEY_SUM).alias("today_revenue"),
        _money_sum("total_amount").alias("total_revenue"),
    )
    stock = t.inventory.agg(
        F.count_if(F.col("quantity") < 10).alias("low_stock"),
        F.count(F.lit(1)).alias("total_products"),
    )
    return sales.crossJoin(stock).select(
        "today_sales", "today_revenue", "total_revenue", "low_stock", "total_products"
    )


DASHBOARD_KPIS_SQL = """
SELECT CAST(count(*) FILTER (WHERE CAST(sale_date AS DATE) = DATE '2024-06-30') AS BIGINT) AS today_sales,
       CAST(coalesce(sum(total_amount) FILTER (WHERE CAST(sale_date AS DATE) = DATE '2024-06-30'), 0) AS DECIMAL(20,2)) AS today_revenue,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       (SELECT CAST(count(*) AS BIGINT) FROM inventory WHERE quantity < 10) AS low_stock,
       (SELECT CAST(count(*) AS BIGINT) FROM inventory) AS total_products
FROM sale_headers
"""


def daily_counts(headers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sale count and summed header total per (key, calendar day)."""
    return headers.groupBy(*by, F.to_date("sale_date").alias("day")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("revenue"),
    )


def daily_sales(t: ShopTables, as_of: dt.date, days: int = 30) -> DataFrame:
    """Zero-filled count and revenue for ``as_of - days`` to ``as_of - 1``."""
    first, last = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    counts = daily_counts(t.sales_in_days(first, last))
    return fill_calendar(counts, first, last, {"sales_count": 0, "revenue": 0}).orderBy("day")


DAILY_SALES_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2024-05-31', DATE '2024-06-30', INTERVAL 1 DAY) t(d)
), agg AS (
  SELECT CAST(sale_date AS DATE) AS day, count(*) AS n, sum(total_amount) AS r
  FROM sale_headers
  WHERE sale_date >= TIMESTAMP '2024-05-31' AND sale_date < TIMESTAMP '2024-06-30'
  GROUP BY 1
)
SELECT days.day, strftime(days.day, '%b %-d') AS label,
       CAST(coalesce(n, 0) AS BIGINT) AS sales_count,
       CAST(coalesce(r, 0) AS DECIMAL(20,2)) AS revenue
FROM days LEFT JOIN agg USING (day) ORDER BY day
"""


def _filtered_headers(t: ShopTables, flt: ReportFilter, first: dt.date, last: dt.date) -> DataFrame:
    headers = t.sales_in_days(first, last).select(*SALE_COLUMNS)
    if flt.user_id is not None:
        headers = headers.where(F.col("user_id") == F.lit(flt.user_id))
    return headers


def daily_sales_filtered(t: ShopTables, flt: ReportFilter, as_of: dt.date) -> DataFrame:
    """The summary chart's daily series (at most 30 days).

    With a product filter, whole baskets holding the product are counted at
    their full header total.
    """
    rng = summary_range(flt, as_of)
    if rng is None:
        first, last = as_of, as_of - dt.timedelta(days=1)
    else:
        first, last = rng
    headers = _filtered_headers(t, flt, first, last)
    if flt.product_id is not None:
        holding = t.sale_items.where(F.col("product_id") == F.lit(flt.product_id)).select("sale_id")
        headers = headers.join(holding, "sale_id", "left_semi")
    return fill_calendar(daily_counts(headers), first, last, {"sales_count": 0, "revenue": 0}).orderBy("day")


DAILY_SALES_FILTERED_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)
), agg AS (
  SELECT CAST(sale_date AS DATE) AS day, count(*) AS n, sum(total_amount) AS r
  FROM sale_headers
  WHERE sale_date >= TIMESTAMP '2024-06-01' AND sale_date < TIMESTAMP '2024-07-01'
  GROUP BY 1
)
SELECT days.day, strftime(days.day, '%b %-d') AS label,
       CAST(coalesce(n, 0) AS BIGINT) AS sales_count,
       CAST(coalesce(r, 0) AS DECIMAL(20,2)) AS revenue
FROM days LEFT JOIN agg USING (day) ORDER BY day
"""


def daily_history(headers: DataFrame, as_of: dt.date | None, days: int = 90, by: tuple[str, ...] = ()) -> DataFrame:
    """Sparse daily series: only days with sales, with weekday and day of month.

    ``as_of=None`` takes the whole history.
    """
    if as_of is not None:
        headers = headers.where(trailing_window("sale_date", as_of, days))
    return (
        daily_counts(headers, by)
        .withColumnRenamed("revenue", "daily_revenue")
        .withColumn("day_of_week", F.dayofweek("day"))
        .withColumn("day_of_month", F.dayofmonth("day"))
    )


DAILY_HISTORY_SQL = """
SELECT CAST(sale_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS daily_revenue,
       CAST(dayofweek(CAST(sale_date AS DATE)) + 1 AS INTEGER) AS day_of_week,
       CAST(dayofmonth(CAST(sale_date AS DATE)) AS INTEGER) AS day_of_month
FROM sale_headers
WHERE sale_date >= TIMESTAMP '2024-04-01' AND sale_date < TIMESTAMP '2024-07-01'
GROUP BY 1 ORDER BY 1
"""

CASHIER_DAILY_SALES_SQL = """
SELECT user_id, CAST(sale_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS daily_revenue,
       CAST(dayofweek(CAST(sale_date AS DATE)) + 1 AS INTEGER) AS day_of_week,
       CAST(dayofmonth(CAST(sale_date AS DATE)) AS INTEGER) AS day_of_month
FROM sale_headers GROUP BY 1, 2 ORDER BY 1, 2
"""


def _report_tables(t: ShopTables, flt: ReportFilter) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Sale headers and lines under the filters, product names and cashier names."""
    headers = t.sales_in_days(flt.date_from, flt.date_to).select(*SALE_COLUMNS).where(flt.header_condition())
    lines = t.sale_items.select("sale_item_id", "sale_id", "product_id", "quantity", "subtotal")
    if flt.product_id is not None:
        lines = lines.where(F.col("product_id") == F.lit(flt.product_id))
    products = t.inventory.select("product_id", F.col("name").alias("product"))
    cashiers = t.staff.select("user_id", F.col("name").alias("cashier"))
    return headers, lines, products, cashiers


def report_lines(t: ShopTables, flt: ReportFilter) -> DataFrame:
    """Lines joined to their sale, cashier and product under the filters.

    Products come first, while lines are narrow; each sale gets its cashier before it is repeated for its lines.
    """
    headers, lines, products, cashiers = _report_tables(t, flt)
    return lines.join(products, "product_id").join(headers.join(cashiers, "user_id"), "sale_id")


def newest_first() -> list:
    """The order of the report's lines."""
    return [F.col("sale_date").desc(), "sale_id", "sale_item_id"]


def report_lines_to_sort(t: ShopTables, flt: ReportFilter) -> DataFrame:
    """:func:`report_lines`, spread over the tasks so that sorting them by :func:`newest_first` moves none of them again.

    Lines move with ids only, to their sale and then to their place in the order. They get their names there, if the
    names are few enough to be sent to every task.
    """
    headers, lines, products, cashiers = _report_tables(t, flt)
    if max(products.count(), cashiers.count()) > sizes.FEW_NAMES:
        return report_lines(t, flt)
    # Columns with small numbers come first: rows shuffled in this order compress better.
    moved = ["quantity", "subtotal", "product_id", "sale_item_id", "sale_id", "user_id", "total_amount", "sale_date"]
    placed = lines.join(headers, "sale_id").select(*moved).repartitionByRange(*newest_first())
    return placed.join(F.broadcast(products), "product_id").join(F.broadcast(cashiers), "user_id")


def sales_report(t: ShopTables, flt: ReportFilter = NO_FILTER) -> DataFrame:
    """One row per line under the filters, newest sale first."""
    return (
        report_lines_to_sort(t, flt)
        .select("sale_id", "sale_item_id", "sale_date", "cashier", "product", "quantity", "subtotal", "total_amount")
        .orderBy(*newest_first())
    )


SALES_REPORT_SQL = """
SELECT h.sale_id, i.sale_item_id, h.sale_date, s.name AS cashier, p.name AS product,
       i.quantity, i.subtotal, h.total_amount
FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
JOIN staff s ON s.user_id = h.user_id JOIN inventory p ON p.product_id = i.product_id
ORDER BY h.sale_date DESC, h.sale_id, i.sale_item_id
"""


def sales_report_totals(t: ShopTables, flt: ReportFilter = NO_FILTER) -> DataFrame:
    """Distinct sales, summed line subtotals and units of the report rows."""
    return report_lines(t, flt).agg(
        F.count_distinct("sale_id").alias("total_sales"),
        _money_sum("subtotal").alias("total_revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_units"),
    )


SALES_REPORT_TOTALS_SQL = """
SELECT CAST(count(DISTINCT h.sale_id) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(i.subtotal), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS total_units
FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
JOIN staff s ON s.user_id = h.user_id JOIN inventory p ON p.product_id = i.product_id
"""


def rank_products(per_product: DataFrame, t: ShopTables, value: str, k: int) -> DataFrame:
    """The ``k`` products with the highest ``value``, named."""
    named = per_product.join(t.inventory.select("product_id", "name"), "product_id")
    return named.orderBy(F.col(value).desc(), "product_id").limit(k).select("product_id", "name", value)


def _window_lines(t: ShopTables, as_of: dt.date, days: int) -> DataFrame:
    return t.lines_in_days(as_of - dt.timedelta(days=days), as_of).select("sale_id", "product_id", "quantity", "subtotal")


def top_products(t: ShopTables, as_of: dt.date, days: int = 30, k: int = 5) -> DataFrame:
    """Most units sold in the trailing window, grouped by product id."""
    units = _window_lines(t, as_of, days).groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    return rank_products(units, t, "units", k)


TOP_PRODUCTS_SQL = """
SELECT i.product_id, p.name, CAST(sum(i.quantity) AS BIGINT) AS units
FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
JOIN inventory p ON p.product_id = i.product_id
WHERE h.sale_date >= TIMESTAMP '2024-05-31' AND h.sale_date < TIMESTAMP '2024-07-01'
GROUP BY i.product_id, p.name ORDER BY units DESC, i.product_id LIMIT 5
"""


def revenue_distribution(t: ShopTables, as_of: dt.date, days: int = 30, k: int = 5) -> DataFrame:
    """Highest summed line subtotals in the trailing window (amounts, not shares)."""
    revenue = _window_lines(t, as_of, days).groupBy("product_id").agg(
        F.sum("subtotal").cast(MONEY_SUM).alias("revenue")
    )
    return rank_products(revenue, t, "revenue", k)


REVENUE_DISTRIBUTION_SQL = """
SELECT i.product_id, p.name, CAST(sum(i.subtotal) AS DECIMAL(20,2)) AS revenue
FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
JOIN inventory p ON p.product_id = i.product_id
WHERE h.sale_date >= TIMESTAMP '2024-05-31' AND h.sale_date < TIMESTAMP '2024-07-01'
GROUP BY i.product_id, p.name ORDER BY revenue DESC, i.product_id LIMIT 5
"""


def top_products_filtered(t: ShopTables, flt: ReportFilter, as_of: dt.date, k: int = 5) -> DataFrame:
    """Best sellers by units over the summary range, cashier and product filters."""
    rng = summary_range(flt, as_of)
    if rng is None:
        first, last = as_of, as_of - dt.timedelta(days=1)
    else:
        first, last = rng
    lines = t.lines_in_days(first, last).select("sale_id", "product_id", "quantity")
    if flt.product_id is not None:
        lines = lines.where(F.col("product_id") == F.lit(flt.product_id))
    if flt.user_id is not None:
        lines = lines.join(_filtered_headers(t, flt, first, last).select("sale_id"), "sale_id", "left_semi")
    units = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    return rank_products(units, t, "units", k)


TOP_PRODUCTS_FILTERED_SQL = """
SELECT i.product_id, p.name, CAST(sum(i.quantity) AS BIGINT) AS units
FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
JOIN inventory p ON p.product_id = i.product_id
WHERE h.sale_date >= TIMESTAMP '2024-06-01' AND h.sale_date < TIMESTAMP '2024-07-01'
GROUP BY i.product_id, p.name ORDER BY units DESC, i.product_id LIMIT 5
"""


def low_stock_products(t: ShopTables, threshold: int = 10, k: int = 5) -> DataFrame:
    """The ``k`` lowest-stock products under ``threshold`` (zero and negative included)."""
    return (
        t.inventory.where(F.col("quantity") < threshold)
        .orderBy("quantity", "product_id")
        .limit(k)
        .select("product_id", "name", "quantity", "price")
    )


LOW_STOCK_PRODUCTS_SQL = """
SELECT product_id, name, quantity, price FROM inventory WHERE quantity < 10
ORDER BY quantity, product_id LIMIT 5
"""


def top_stock(t: ShopTables, k: int = 10) -> DataFrame:
    """The ``k`` products holding the most stock; no filter applies."""
    return (
        t.inventory.orderBy(F.col("quantity").desc(), name_key("name").asc_nulls_first(), "product_id")
        .limit(k)
        .select("product_id", "name", "quantity")
    )


TOP_STOCK_SQL = """
SELECT product_id, name, quantity FROM inventory
ORDER BY quantity DESC, lower(name) NULLS FIRST, product_id LIMIT 10
"""


def product_daily_units(t: ShopTables, as_of: dt.date, days: int = 30) -> DataFrame:
    """Zero-filled units and line revenue per catalogue product and day.

    The range is ``as_of - days + 1`` to ``as_of``. Lines are aggregated per
    (product, day) before the product × day grid is joined.
    """
    first = as_of - dt.timedelta(days=days - 1)
    per_day = (
        t.lines_in_days(first, as_of, with_day=True)
        .groupBy("product_id", "day")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("subtotal").cast(MONEY_SUM).alias("revenue"),
        )
    )
    keys = t.inventory.select("product_id")
    return fill_calendar(per_day, first, as_of, {"units": 0, "revenue": 0}, keys=keys).select(
        "product_id", "day", "label", "units", "revenue"
    )


PRODUCT_DAILY_UNITS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)
), agg AS (
  SELECT i.product_id, CAST(h.sale_date AS DATE) AS day, sum(i.quantity) AS u, sum(i.subtotal) AS r
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  WHERE h.sale_date >= TIMESTAMP '2024-06-01' AND h.sale_date < TIMESTAMP '2024-07-01'
  GROUP BY 1, 2
)
SELECT p.product_id, d.day, strftime(d.day, '%b %-d') AS label,
       CAST(coalesce(a.u, 0) AS BIGINT) AS units, CAST(coalesce(a.r, 0) AS DECIMAL(20,2)) AS revenue
FROM inventory p CROSS JOIN days d
LEFT JOIN agg a ON a.product_id = p.product_id AND a.day = d.day
"""


def product_day_units(t: ShopTables, as_of: dt.date, days: int = 90) -> DataFrame:
    """Per product and day of the trailing window: units sold, as the series value ``sales_count``."""
    lines = t.lines_in_days(as_of - dt.timedelta(days=days), as_of, with_day=True)
    return lines.groupBy("product_id", "day").agg(F.sum("quantity").alias("sales_count"))


def product_day_sales(t: ShopTables, as_of: dt.date, days: int = 90) -> DataFrame:
    """Per product and day of the trailing window: distinct sales holding the product.

    Days without such a sale are absent. This is the per-product series the
    keyed forecast is fitted on.
    """
    return (
        t.lines_in_days(as_of - dt.timedelta(days=days), as_of, with_day=True)
        .groupBy("product_id", "day")
        .agg(F.count_distinct("sale_id").alias("sales_count"))
    )
