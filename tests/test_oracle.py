"""Each query against its reference SQL, run by DuckDB over the same tables at sf0.01."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import assert_same_rows
from tillsight.operators import audit, baskets, changes, charts, documents, forecast, histories, inventory, reports, sales, search
from tillsight.plans import jobs
from tillsight.streaming import live

TABLES = ["staff", "inventory", "sale_headers", "sale_items", "sale_voids", "stock_movements", "stock_deliveries",
          "cart_lines", "product_changes", "user_changes"]

CASES = {
    "dashboard_kpis": (jobs.dashboard_kpis, sales.DASHBOARD_KPIS_SQL),
    "recent_sales": (jobs.recent_sales, sales.RECENT_SALES_SQL),
    "low_stock_products": (jobs.low_stock_products, sales.LOW_STOCK_PRODUCTS_SQL),
    "daily_sales": (jobs.daily_sales, sales.DAILY_SALES_SQL),
    "top_products": (jobs.top_products, sales.TOP_PRODUCTS_SQL),
    "revenue_distribution": (jobs.revenue_distribution, sales.REVENUE_DISTRIBUTION_SQL),
    "inventory_forecast": (jobs.inventory_forecast, inventory.INVENTORY_FORECAST_SQL),
    "inventory_forecast_all": (jobs.inventory_forecast_all, inventory.INVENTORY_FORECAST_ALL_SQL),
    "sales_with_cashier": (jobs.sales_with_cashier, sales.SALES_WITH_CASHIER_SQL),
    "sale_receipt": (jobs.sale_receipt, sales.SALE_RECEIPT_SQL),
    "sales_containing_product": (jobs.sales_containing_product, sales.SALES_CONTAINING_PRODUCT_SQL),
    "product_sales_history": (jobs.product_sales_history, sales.PRODUCT_SALES_HISTORY_SQL),
    "distinct_cashiers": (jobs.distinct_cashiers, sales.DISTINCT_CASHIERS_SQL),
    "suggest_products": (jobs.suggest_products, search.SUGGEST_PRODUCTS_SQL),
    "suggest_users": (jobs.suggest_users, search.SUGGEST_USERS_SQL),
    "list_products_by_name": (jobs.list_products_by_name, search.LIST_PRODUCTS_BY_NAME_SQL),
    "list_users_by_name": (jobs.list_users_by_name, search.LIST_USERS_BY_NAME_SQL),
    "lookup_products": (jobs.lookup_products, search.LOOKUP_PRODUCTS_SQL),
    "lookup_users": (jobs.lookup_users, search.LOOKUP_USERS_SQL),
    "sales_report": (jobs.sales_report, sales.SALES_REPORT_SQL),
    "sales_report_totals": (jobs.sales_report_totals, sales.SALES_REPORT_TOTALS_SQL),
    "inventory_valuation": (jobs.inventory_valuation, inventory.INVENTORY_VALUATION_SQL),
    "inventory_totals": (jobs.inventory_totals, inventory.INVENTORY_TOTALS_SQL),
    "low_stock_chart": (jobs.low_stock_chart, charts.LOW_STOCK_CHART_SQL),
    "revenue_distribution_chart": (jobs.revenue_distribution_chart, charts.REVENUE_DISTRIBUTION_CHART_SQL),
    "search_sales": (jobs.search_sales, search.SEARCH_SALES_SQL),
    "search_sellable_products": (jobs.search_sellable_products, search.SEARCH_SELLABLE_PRODUCTS_SQL),
    "search_products": (jobs.search_products, search.SEARCH_PRODUCTS_SQL),
    "search_users": (jobs.search_users, search.SEARCH_USERS_SQL),
    "browse_sales": (jobs.browse_sales, search.BROWSE_SALES_SQL),
    "sales_in_period": (jobs.sales_in_period, search.SALES_IN_PERIOD_SQL),
    "sales_by_value": (jobs.sales_by_value, search.SALES_BY_VALUE_SQL),
    "browse_products": (jobs.browse_products, search.BROWSE_PRODUCTS_SQL),
    "browse_users": (jobs.browse_users, search.BROWSE_USERS_SQL),
    "sellable_products": (jobs.sellable_products, search.SELLABLE_PRODUCTS_SQL),
    "filter_stock_level": (jobs.filter_stock_level, search.FILTER_STOCK_LEVEL_SQL),
    "daily_sales_filtered": (jobs.daily_sales_filtered, sales.DAILY_SALES_FILTERED_SQL),
    "top_products_filtered": (jobs.top_products_filtered, sales.TOP_PRODUCTS_FILTERED_SQL),
    "top_stock": (jobs.top_stock, sales.TOP_STOCK_SQL),
    "daily_history": (jobs.daily_history, sales.DAILY_HISTORY_SQL),
    "cashier_daily_sales": (jobs.cashier_daily_sales, sales.CASHIER_DAILY_SALES_SQL),
    "product_daily_units": (jobs.product_daily_units, sales.PRODUCT_DAILY_UNITS_SQL),
    "product_consumption": (jobs.product_consumption, inventory.PRODUCT_CONSUMPTION_SQL),
    "linear_trend": (jobs.linear_trend, forecast.LINEAR_TREND_SQL),
    "volatility": (jobs.volatility, forecast.VOLATILITY_SQL),
    "growth_rate": (jobs.growth_rate, forecast.GROWTH_RATE_SQL),
    "trend_indicators": (jobs.trend_indicators, forecast.TREND_INDICATORS_SQL),
    "weekday_index": (jobs.weekday_index, forecast.WEEKDAY_INDEX_SQL),
    "monthday_index": (jobs.monthday_index, forecast.MONTHDAY_INDEX_SQL),
    "linear_forecast": (jobs.linear_forecast, forecast.LINEAR_FORECAST_SQL),
    "positional_seasonality": (jobs.positional_seasonality, forecast.POSITIONAL_SEASONALITY_SQL),
    "apply_stock_deltas": (jobs.apply_stock_deltas, changes.APPLY_STOCK_DELTAS_SQL),
    "validate_cart_lines": (jobs.validate_cart_lines, changes.VALIDATE_CART_LINES_SQL),
    "price_carts": (jobs.price_carts, changes.PRICE_CARTS_SQL),
    "check_constraints": (jobs.check_constraints, changes.CHECK_CONSTRAINTS_SQL),
    "sales_forecast": (jobs.sales_forecast, forecast.SALES_FORECAST_SQL),
    "live_daily_sales": (jobs.live_daily_sales, live.LIVE_DAILY_SALES_SQL),
    "live_dashboard_kpis": (jobs.live_dashboard_kpis, sales.DASHBOARD_KPIS_SQL),
    "live_sales_forecast": (jobs.live_sales_forecast, charts.SALES_FORECAST_TIMELINE_SQL),
    "live_restocking": (jobs.live_restocking, live.LIVE_RESTOCKING_SQL),
    "live_stock_alerts": (jobs.live_stock_alerts, live.LIVE_STOCK_ALERTS_SQL),
    "live_product_rankings": (jobs.live_product_rankings, live.LIVE_PRODUCT_RANKINGS_SQL),
    "ingest_stock_movements": (jobs.ingest_stock_movements, live.INGEST_STOCK_MOVEMENTS_SQL),
    "recursive_forecast": (jobs.recursive_forecast, forecast.RECURSIVE_FORECAST_SQL),
    "sales_report_display": (jobs.sales_report_display, reports.SALES_REPORT_DISPLAY_SQL),
    "inventory_report_display": (jobs.inventory_report_display, reports.INVENTORY_REPORT_DISPLAY_SQL),
    "product_sales_forecast": (jobs.product_sales_forecast, forecast.PRODUCT_SALES_FORECAST_SQL),
    "sales_patterns": (jobs.sales_patterns, forecast.SALES_PATTERNS_SQL),
    "cashier_sales_patterns": (jobs.cashier_sales_patterns, forecast.CASHIER_SALES_PATTERNS_SQL),
    "dashboard_document": (jobs.dashboard_document, documents.DASHBOARD_DOCUMENT_SQL),
    "sales_documents": (jobs.sales_documents, documents.SALES_DOCUMENTS_SQL),
    "bought_together": (jobs.bought_together, baskets.BOUGHT_TOGETHER_SQL),
    "reconcile_sales": (jobs.reconcile_sales, audit.RECONCILE_SALES_SQL),
    "undercharged_lines": (jobs.undercharged_lines, audit.UNDERCHARGED_LINES_SQL),
    "stock_history": (jobs.stock_history, histories.STOCK_HISTORY_SQL),
    "sales_forecast_timeline": (jobs.sales_forecast_timeline, charts.SALES_FORECAST_TIMELINE_SQL),
}

ORDERED = {"recent_sales", "low_stock_products", "daily_sales", "top_products", "revenue_distribution",
           "inventory_forecast", "sales_with_cashier", "distinct_cashiers", "suggest_products", "suggest_users",
           "list_products_by_name", "list_users_by_name", "sales_report", "inventory_valuation",
           "search_sales", "search_sellable_products", "search_products", "search_users", "browse_sales",
           "sales_in_period", "sales_by_value", "browse_products", "browse_users", "sellable_products",
           "filter_stock_level", "daily_sales_filtered", "top_products_filtered", "top_stock", "low_stock_chart",
           "revenue_distribution_chart", "sales_forecast", "sales_forecast_timeline",
           "sales_report_display", "inventory_report_display"}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, sf001, name):
    job, sql = CASES[name]
    actual = job(spark, sf001).collect()
    expected = duck.execute(sql).fetchall()
    assert len(expected) > 0
    assert_same_rows(actual, expected, ordered=name in ORDERED)
