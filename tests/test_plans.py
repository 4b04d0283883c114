"""Plan checks: filters reach the scan, no Python in the plans, top-k stays local."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from tillsight.plans import jobs

BATCH_JOBS = [
    "dashboard_kpis", "recent_sales", "low_stock_products", "daily_sales", "top_products", "revenue_distribution",
    "sales_forecast_timeline", "inventory_forecast", "sales_patterns", "sales_forecast", "seeded_sales_forecast",
    "recursive_forecast", "product_sales_forecast", "cashier_sales_patterns", "sale_receipt",
    "product_sales_history", "chart_payload", "sales_report_display", "inventory_report_display",
    "summary_payload", "search_sales", "browse_sales", "browse_products", "product_daily_units",
    "product_consumption", "inventory_forecast_all", "price_carts", "validate_cart_lines", "apply_stock_deltas",
    "check_constraints",
]


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_window_filter_reaches_the_scan(spark, root):
    text = plan_text(jobs.top_products(spark, root))
    assert "GreaterThanOrEqual(sale_date,2024-05-31T00:00)" in text
    assert "LessThan(sale_date,2024-07-01T00:00)" in text
    assert "TakeOrderedAndProject" in text


def test_scans_read_only_needed_columns(spark, root):
    text = plan_text(jobs.top_products(spark, root))
    assert "ReadSchema: struct<sale_id:bigint,product_id:bigint,quantity:int>" in text
    assert "ReadSchema: struct<sale_id:bigint,sale_date:timestamp_ntz>" in text


def test_lines_are_aggregated_before_the_catalogue_join(spark, root):
    text = plan_text(jobs.product_consumption(spark, root), "extended")
    physical = text.split("== Physical Plan ==")[1]
    assert physical.count("HashAggregate") >= 4


def test_charts_share_one_total_per_product(spark, root):
    text = plan_text(jobs.chart_payload(spark, root))
    # What is left after the shared total: the all-time units of the few products with the least stock.
    assert sum("Location" in line and "sale_items" in line for line in text.splitlines()) == 1


def test_printable_sales_report_sorts_before_it_formats(spark, sf001):
    plan = jobs.sales_report_display(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Sort [", 1)
    assert "date_text" in above and "date_text" not in below
