"""One job per report, chart, forecast, batch change and live view.

A job takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and keyword parameters. Reporting jobs return lazy
DataFrames. Jobs that change tables write the new snapshots and their status
rows to a fresh run folder under ``spark.checkpoint.dir`` and return the
status rows read back from it. Live jobs run their stream until the input is
drained and return the sink's final table.

``as_of`` is the business date reports are run for; it defaults to the last
trading day of the bundled sales history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillsight import schema as S
from tillsight.functions.dates import as_date
from tillsight.functions.sizes import parts_for, sent_if_few
from tillsight.operators import audit, baskets
from tillsight.operators import changes as ch
from tillsight.operators import charts, closing, documents, histories, summary
from tillsight.operators import forecast as fc
from tillsight.operators import inventory as inv
from tillsight.operators import reports, rolling
from tillsight.operators import sales
from tillsight.operators import search
from tillsight.operators.filters import ReportFilter
from tillsight.sources import days as by_day
from tillsight.sources import export
from tillsight.sources import store
from tillsight.sources.tables import load_tables, read_table, table_path
from tillsight.streaming import live

DEFAULT_AS_OF = dt.date(2024, 6, 30)


def _t(spark: SparkSession, root: str):
    return load_tables(spark, root)


def _history(spark, root, as_of, days=90, by=()):
    day = as_of_date(as_of)
    headers = _t(spark, root).sales_in_days(day - dt.timedelta(days=days), day)
    return sales.daily_history(headers, day, days, by)


def as_of_date(value) -> dt.date:
    return DEFAULT_AS_OF if value is None else as_date(value)


def _cut(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into ``spark.checkpoint.dir``: computed once, survives executor loss."""
    return df.checkpoint(eager=True)


def _write_change(spark: SparkSession, job: str, result: ch.ChangeResult) -> DataFrame:
    folder = store.run_folder(spark, job)
    for name, df in result.tables.items():
        store.write_table(df, folder, name)
    store.write_table(result.result, folder, "result")
    return spark.read.parquet(table_path(folder, "result"))


# Tables -------------------------------------------------------------------


def load_shop_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the four tables under their declared schemas; row counts per table."""
    target = target or store.run_folder(spark, "load_shop_tables")
    return store.publish_tables(spark, root, target)


def init_shop_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Create the tables that ``root`` lacks and seed staff and inventory, all in ``target`` (default: a new folder).

    Staff and inventory are copied there first, as rows may be added; sale headers and
    lines stay where they are. Running it again on the same target adds nothing.
    """
    target = target or store.run_folder(spark, "init_shop_tables")
    existing = [name for name in S.SHOP_TABLES if store.table_exists(spark, root, name)]
    for name in ("staff", "inventory"):
        if name in existing and not store.table_exists(spark, target, name):
            store.write_table(read_table(spark, root, name), target, name)
    return store.init_shop_tables(spark, target, {"staff", "inventory", *S.SHOP_TABLES} - ({*existing} - {"staff", "inventory"}))


# Dashboard and charts -------------------------------------------------------


def dashboard_kpis(spark, root, as_of=None):
    return sales.dashboard_kpis(_t(spark, root), as_of_date(as_of))


def recent_sales(spark, root, k=5):
    return sales.recent_sales(_t(spark, root), k)


def low_stock_products(spark, root, threshold=10, k=5):
    return sales.low_stock_products(_t(spark, root), threshold, k)


def daily_sales(spark, root, as_of=None, days=30):
    return sales.daily_sales(_t(spark, root), as_of_date(as_of), days)


def top_products(spark, root, as_of=None, days=30, k=5):
    return sales.top_products(_t(spark, root), as_of_date(as_of), days, k)


def revenue_distribution(spark, root, as_of=None, days=30, k=5):
    return sales.revenue_distribution(_t(spark, root), as_of_date(as_of), days, k)


def sales_forecast_timeline(spark, root, as_of=None):
    return charts.forecast_timeline(_t(spark, root), as_of_date(as_of))


def inventory_forecast(spark, root, as_of=None, k=8):
    return inv.inventory_forecast(_t(spark, root), as_of_date(as_of), k)


def inventory_forecast_all(spark, root, as_of=None):
    return inv.inventory_forecast(_t(spark, root), as_of_date(as_of), None)


def dashboard_document(spark, root, as_of=None):
    return documents.dashboard_document(_t(spark, root), as_of_date(as_of))


def low_stock_chart(spark, root):
    return charts.low_stock_chart(_t(spark, root))


def revenue_distribution_chart(spark, root, as_of=None):
    return charts.revenue_distribution_chart(_t(spark, root), as_of_date(as_of))


def chart_payload(spark, root, as_of=None):
    return charts.chart_documents(_t(spark, root), as_of_date(as_of), materialize=_cut)


def summary_payload(spark, root, as_of=None, date_from=None, date_to=None, product_id=None, user_id=None):
    flt = ReportFilter(date_from, date_to, product_id, user_id)
    return charts.summary_payload(_t(spark, root), flt, as_of_date(as_of))


# Series statistics and forecasts ------------------------------------------------


def daily_history(spark, root, as_of=None, days=90):
    return _history(spark, root, as_of, days)


def cashier_daily_sales(spark, root):
    return sales.daily_history(_t(spark, root).sale_headers, None, by=("user_id",))


def linear_trend(spark, root, as_of=None):
    return fc.linear_trend(_history(spark, root, as_of))


def volatility(spark, root, as_of=None):
    return fc.volatility(_history(spark, root, as_of))


def growth_rate(spark, root, as_of=None, min_points=14):
    return fc.growth_rate(_history(spark, root, as_of), min_points=min_points)


def weekday_index(spark, root, as_of=None):
    return fc.weekday_index(_history(spark, root, as_of))


def monthday_index(spark, root, as_of=None):
    return fc.monthday_index(_history(spark, root, as_of))


def sales_patterns(spark, root, as_of=None):
    return fc.sales_patterns(_history(spark, root, as_of))


def sales_forecast(spark, root, as_of=None, horizon=30, align="reference"):
    return fc.sales_forecast(_history(spark, root, as_of), as_of_date(as_of), horizon, align=align)


def seeded_sales_forecast(spark, root, as_of=None, seed=7):
    return fc.sales_forecast(_history(spark, root, as_of), as_of_date(as_of), seed=seed)


def linear_forecast(spark, root, as_of=None, horizon=30):
    return fc.linear_forecast(_history(spark, root, as_of), horizon)


def trend_indicators(spark, root, as_of=None):
    return fc.trend_indicators(_history(spark, root, as_of))


def positional_seasonality(spark, root, as_of=None):
    return fc.positional_seasonality(_history(spark, root, as_of))


def recursive_forecast(spark, root, as_of=None, horizon=30):
    return fc.recursive_forecast(_history(spark, root, as_of), as_of_date(as_of), horizon)


def product_sales_forecast(spark, root, as_of=None, horizon=30):
    t = _t(spark, root)
    day = as_of_date(as_of)
    series = sales.product_day_sales(t, day, 90)
    keys = t.inventory.select("product_id")
    return fc.sales_forecast(series, day, horizon, by=("product_id",), keys=keys).select(
        "product_id", "day", "h", "forecast"
    )


def cashier_forecast(spark, root, as_of=None, horizon=30):
    """Thirty forecast days of the sale count for every cashier and everyone on the staff list."""
    day, staff = as_of_date(as_of), _t(spark, root).staff
    series = _history(spark, root, as_of, 90, ("user_id",))
    keys = staff.select("user_id").union(series.select("user_id"))
    forecast = fc.sales_forecast(series, day, horizon, by=("user_id",), keys=keys)
    return forecast.join(staff.select("user_id", "name"), "user_id", "left").select("user_id", "name", "day", "h", "forecast")


def product_recursive_forecast(spark, root, as_of=None, horizon=30):
    """Thirty forecast days of units sold for every product with sales in the last ninety days."""
    t, day = _t(spark, root), as_of_date(as_of)
    units = sales.product_day_units(t, day, 90).join(t.inventory.select("product_id"), "product_id", "left_semi")
    forecast = fc.recursive_forecast(units, day, horizon, by=("product_id",))
    return forecast.select("product_id", "day", "h", "forecast")


def cashier_sales_patterns(spark, root, as_of=None):
    return fc.sales_patterns(_history(spark, root, as_of, 90, ("user_id",)), by=("user_id",))


def forecast_backtest(spark, root, today=None):
    """Errors of the three sales forecasts by days ahead, over every day before ``today`` that allows a comparison."""
    daily = _cut(sales.daily_counts(_t(spark, root).sale_headers))
    return rolling.forecast_backtest(daily, as_of_date(today))


# Sales lists, receipts and reports ---------------------------------------------


def sales_with_cashier(spark, root):
    return sales.sales_with_cashier(_t(spark, root))


def sale_receipt(spark, root, sale_ids=None):
    return sales.sale_receipt(_t(spark, root), sale_ids)


def sales_documents(spark, root):
    return documents.sales_documents(_t(spark, root))


def bought_together(spark, root, k=5):
    return baskets.bought_together(_t(spark, root), k)


def reconcile_sales(spark, root):
    return audit.reconcile_sales(_t(spark, root))


def undercharged_lines(spark, root, share=0.75):
    return audit.undercharged_lines(_t(spark, root), share)


def sales_containing_product(spark, root, product_id=3):
    return sales.sales_containing_product(_t(spark, root), product_id)


def product_sales_history(spark, root, as_of=None, days=90):
    return sales.product_sales_history(_t(spark, root), as_of_date(as_of), days)


def distinct_cashiers(spark, root):
    return sales.distinct_cashiers(_t(spark, root))


def sales_report(spark, root, date_from=None, date_to=None, product_id=None, user_id=None):
    return sales.sales_report(_t(spark, root), ReportFilter(date_from, date_to, product_id, user_id))


def sales_report_totals(spark, root, date_from=None, date_to=None, product_id=None, user_id=None):
    return sales.sales_report_totals(_t(spark, root), ReportFilter(date_from, date_to, product_id, user_id))


def sales_report_display(spark, root, date_from=None, date_to=None, product_id=None, user_id=None):
    return reports.sales_report_display(_t(spark, root), ReportFilter(date_from, date_to, product_id, user_id))


def inventory_valuation(spark, root):
    return inv.inventory_valuation(_t(spark, root))


def inventory_totals(spark, root):
    return inv.inventory_totals(_t(spark, root))


def inventory_report_display(spark, root):
    return reports.inventory_report_display(_t(spark, root))


def daily_sales_filtered(spark, root, as_of=None, date_from=None, date_to=None, product_id=None, user_id=None):
    flt = ReportFilter(date_from, date_to, product_id, user_id)
    return sales.daily_sales_filtered(_t(spark, root), flt, as_of_date(as_of))


def top_products_filtered(spark, root, as_of=None, date_from=None, date_to=None, product_id=None, user_id=None, k=5):
    flt = ReportFilter(date_from, date_to, product_id, user_id)
    return sales.top_products_filtered(_t(spark, root), flt, as_of_date(as_of), k)


def top_stock(spark, root, k=10):
    return sales.top_stock(_t(spark, root), k)


def product_daily_units(spark, root, as_of=None):
    return sales.product_daily_units(_t(spark, root), as_of_date(as_of))


def product_consumption(spark, root, as_of=None):
    return inv.product_consumption(_t(spark, root), as_of_date(as_of))


# Search and browse ------------------------------------------------------------


def search_sales(spark, root, term="el", day=None, k=50):
    return search.search_sales(_t(spark, root), term, None if day is None else as_date(day), k)


def search_results_json(spark, root):
    return export.json_records(search.search_sales(_t(spark, root)))


def search_sellable_products(spark, root, term="sour", k=10):
    return search.search_sellable_products(_t(spark, root), term, k)


def search_products(spark, root, term="fizz", k=20):
    return search.search_products(_t(spark, root), term, k)


def search_users(spark, root, term="ka", k=20):
    return search.search_users(_t(spark, root), term, k)


def browse_sales(spark, root, term="sa", day=None, start=None, end=None, min_amount=0, max_amount=None,
                 cashier=None, sort="date_desc"):
    conv = (lambda d: None if d is None else as_date(d))
    return search.browse_sales(_t(spark, root), term, conv(day), conv(start), conv(end), min_amount, max_amount,
                               cashier, sort)


def sales_in_period(spark, root, as_of=None, period="week"):
    return search.sales_in_period(_t(spark, root), as_of_date(as_of), period)


def sales_by_value(spark, root, band="high"):
    return search.sales_by_value(_t(spark, root), band)


def browse_products(spark, root, term="ch", min_price=0, max_price=None, level=None, sort="name"):
    return search.browse_products(_t(spark, root), term, min_price, max_price, level, sort)


def browse_users(spark, root, term="ri", fields=("username", "name"), role=None, sort="name"):
    return search.browse_users(_t(spark, root), term, tuple(fields), role, sort)


def sellable_products(spark, root):
    return search.sellable_products(_t(spark, root))


def filter_stock_level(spark, root, level="low_stock"):
    return search.stock_level_products(_t(spark, root), level)


def suggest_products(spark, root, term="ca", k=10):
    return search.suggest_products(_t(spark, root), term, k)


def suggest_users(spark, root, term="lo", k=10):
    return search.suggest_users(_t(spark, root), term, k)


def list_products_by_name(spark, root):
    return search.list_products_by_name(_t(spark, root))


def list_users_by_name(spark, root):
    return search.list_users_by_name(_t(spark, root))


def lookup_products(spark, root, ids=None):
    t = _t(spark, root)
    return search.lookup_products(t, ids, changes=read_table(spark, root, "product_changes"))


def lookup_users(spark, root, ids=None, usernames=None):
    t = _t(spark, root)
    return search.lookup_users(t, ids, usernames, changes=read_table(spark, root, "user_changes"))


# Batch changes ---------------------------------------------------------------


def validate_cart_lines(spark, root):
    return ch.validate_cart_lines(read_table(spark, root, "cart_lines"))


def price_carts(spark, root):
    return ch.price_carts(_t(spark, root), read_table(spark, root, "cart_lines"))


def apply_stock_deltas(spark, root):
    t = _t(spark, root)
    return ch.apply_stock_deltas(t.inventory, ch.movement_deltas(read_table(spark, root, "stock_movements")))


def post_sales(spark, root):
    result = ch.post_sales(_t(spark, root), read_table(spark, root, "cart_lines"), materialize=_cut)
    return _write_change(spark, "post_sales", result)


def void_sales(spark, root):
    result = ch.void_sales(_t(spark, root), read_table(spark, root, "sale_voids"), materialize=_cut)
    return _write_change(spark, "void_sales", result)


def add_products(spark, root):
    result = ch.add_products(_t(spark, root), read_table(spark, root, "product_changes"), materialize=_cut)
    return _write_change(spark, "add_products", result)


def update_products(spark, root):
    return _write_change(
        spark, "update_products", ch.update_products(_t(spark, root), read_table(spark, root, "product_changes"))
    )


def delete_products(spark, root):
    return _write_change(
        spark, "delete_products", ch.delete_products(_t(spark, root), read_table(spark, root, "product_changes"))
    )


def apply_catalogue_changes(spark, root):
    return _write_change(
        spark, "apply_catalogue_changes",
        ch.apply_catalogue_changes(_t(spark, root), read_table(spark, root, "product_changes"), materialize=_cut),
    )


def add_users(spark, root):
    result = ch.add_users(_t(spark, root), read_table(spark, root, "user_changes"), materialize=_cut)
    return _write_change(spark, "add_users", result)


def update_users(spark, root):
    return _write_change(spark, "update_users", ch.update_users(_t(spark, root), read_table(spark, root, "user_changes")))


def delete_users(spark, root):
    return _write_change(spark, "delete_users", ch.delete_users(_t(spark, root), read_table(spark, root, "user_changes")))


def close_day(spark, root, target=None):
    """Apply all waiting changes and publish the four new tables together; the balance of each table before and after.

    Readers find the tables in ``store.published_folder(spark, target)``, with the requests that had no effect in ``problems``.
    """
    target, before = target or store.run_folder(spark, "close_day"), _t(spark, root)
    feeds = [read_table(spark, root, name) for name in ("sale_voids", "cart_lines", "product_changes", "user_changes")]
    after, problems = closing.close_day(before, *feeds, materialize=_cut)
    folder = store.publish_together(spark, target, {name: after.table(name) for name in S.SHOP_TABLES} | {"problems": problems})
    return closing.balance(before, "before").join(closing.balance(_t(spark, folder), "after"), "table_name").select(
        "table_name", "rows_before", "rows_after", "amount_before", "amount_after"
    )


def catalogue_history(spark, root):
    """Every version of every product around the waiting catalogue changes, written as a table and read back."""
    history = histories.catalogue_history(_t(spark, root), read_table(spark, root, "product_changes"), materialize=_cut)
    return spark.read.parquet(store.write_table(history, store.run_folder(spark, "catalogue_history"), "catalogue_history"))


def stock_history(spark, root):
    feeds = [read_table(spark, root, name) for name in ("stock_movements", "stock_deliveries")]
    return histories.stock_history(_t(spark, root).inventory, *feeds)


def refresh_sales_summary(spark, root, target=None):
    """Bring the sales summary in ``target`` up to date with the waiting voids and carts; the whole summary, read back.

    It is built from all sales if ``target`` (default: a new folder) has none yet. After that only the voided and posted
    sales are summed, and only their days are written again.
    """
    target, name = target or store.run_folder(spark, "refresh_sales_summary"), "sales_summary"
    before = _t(spark, root)
    if not by_day.has_days(spark, target, name):
        first = _cut(summary.sales_summary(before.sale_headers, before.sale_items, parts_for(before.sale_items)))
        by_day.replace_days(first, first, target, name)
    voided = ch.void_sales(before, read_table(spark, root, "sale_voids"), materialize=_cut)
    between = before.replace(**voided.tables)
    posted = ch.post_sales(between, read_table(spark, root, "cart_lines"), materialize=_cut)
    after = between.replace(**posted.tables)

    def figures(t, change, status):
        ids = sent_if_few(_cut(change.result.where(f"status = '{status}'").select("sale_id")))
        return _cut(summary.sales_summary(*[df.join(ids, "sale_id", "left_semi") for df in (t.sale_headers, t.sale_items)]))

    removed, added = figures(before, voided, "voided"), figures(after, posted, "posted")
    days = _cut(removed.select("day").unionByName(added.select("day")).distinct())
    old = by_day.read_days(spark, target, name, summary.SUMMARY, days)
    by_day.replace_days(summary.with_changes(old, removed, added), days, target, name)
    return by_day.read_days(spark, target, name, summary.SUMMARY)


def check_constraints(spark, root):
    return ch.check_constraints(_t(spark, root))


# Exports -----------------------------------------------------------------------


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def export_sales_csv(spark, root, date_from=None, date_to=None, product_id=None, user_id=None, at=None):
    """Write the sales report CSV to a run folder; returns the file read back as text columns."""
    flt = ReportFilter(date_from, date_to, product_id, user_id)
    stamp = at or dt.datetime.combine(DEFAULT_AS_OF, dt.time(23, 59, 59))
    path = export.export_sales_csv(_t(spark, root), store.run_folder(spark, "export_sales_csv"), stamp, flt)
    return _read_csv(spark, path)


def export_inventory_csv(spark, root, at=None):
    """Write the inventory report CSV to a run folder; returns the file read back as text columns."""
    stamp = at or dt.datetime.combine(DEFAULT_AS_OF, dt.time(23, 59, 59))
    path = export.export_inventory_csv(_t(spark, root), store.run_folder(spark, "export_inventory_csv"), stamp)
    return _read_csv(spark, path)


# Live views --------------------------------------------------------------------


def ingest_stock_movements(spark, root):
    return live.run_ingest(spark, root, store.run_folder(spark, "ingest_stock_movements"))


def live_daily_sales(spark, root):
    return live.run_daily_sales(spark, root, store.run_folder(spark, "live_daily_sales"))


def live_dashboard_kpis(spark, root, as_of=None):
    return live.run_dashboard_kpis(spark, root, store.run_folder(spark, "live_dashboard_kpis"), as_of_date(as_of))


def live_product_rankings(spark, root, as_of=None):
    return live.run_product_rankings(spark, root, store.run_folder(spark, "live_product_rankings"), as_of_date(as_of))


def live_stock_alerts(spark, root, as_of=None):
    return live.run_stock_alerts(spark, root, store.run_folder(spark, "live_stock_alerts"), as_of_date(as_of))


def live_sales_forecast(spark, root, as_of=None):
    return live.run_sales_forecast(spark, root, store.run_folder(spark, "live_sales_forecast"), as_of_date(as_of))


def live_day_rollover(spark, root):
    return live.run_day_rollover(spark, root, store.run_folder(spark, "live_day_rollover"))


def live_restocking(spark, root):
    return live.run_restocking(spark, root, store.run_folder(spark, "live_restocking"))
