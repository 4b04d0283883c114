"""Every job's output columns and types, on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from tillsight.plans import jobs

EXPECTED = {
    'add_products': 'seq bigint, product_id bigint, name string, description string, price decimal(10,2), quantity int',
    'add_users': 'seq bigint, status string, user_id bigint, username string, name string, role string',
    'apply_stock_deltas': 'product_id bigint, old_quantity int, net_units bigint, new_quantity bigint',
    'browse_products': 'product_id bigint, name string, description string, price decimal(10,2), quantity int',
    'browse_sales': 'sale_id bigint, user_id bigint, sale_date timestamp_ntz, total_amount decimal(10,2), cashier_name string',
    'browse_users': 'user_id bigint, username string, name string, role string',
    'cashier_daily_sales': 'user_id bigint, day date, sales_count bigint, daily_revenue decimal(20,2), day_of_week int, day_of_month int',
    'cashier_sales_patterns': 'user_id bigint, average_daily_sales double, trend double, volatility double, growth_rate double, weekly_pattern map<int,double>, monthly_pattern map<int,double>',
    'chart_payload': 'type string, payload string',
    'check_constraints': 'table_name string, rule string, key bigint',
    'daily_history': 'day date, sales_count bigint, daily_revenue decimal(20,2), day_of_week int, day_of_month int',
    'daily_sales': 'day date, label string, sales_count bigint, revenue decimal(20,2)',
    'daily_sales_filtered': 'day date, label string, sales_count bigint, revenue decimal(20,2)',
    'dashboard_kpis': 'today_sales bigint, today_revenue decimal(20,2), total_revenue decimal(20,2), low_stock bigint, total_products bigint',
    'delete_products': 'product_id bigint, status string',
    'delete_users': 'user_id bigint, status string',
    'distinct_cashiers': 'cashier_name string, last_sale_date timestamp_ntz',
    'filter_stock_level': 'product_id bigint, name string, description string, price decimal(10,2), quantity int',
    'growth_rate': 'n bigint, g double',
    'ingest_stock_movements': 'movement_id bigint, kind string, sale_id bigint, product_id bigint, quantity int, subtotal decimal(10,2), event_time timestamp, arrived_at timestamp',
    'init_shop_tables': 'table_name string, id bigint, name string',
    'inventory_forecast': 'product_id bigint, name string, quantity int, sold_7 bigint, sold_30 bigint, sold_90 bigint, stock_status string, days_until_empty bigint, consumption_trend string',
    'inventory_forecast_all': 'product_id bigint, name string, quantity int, sold_7 bigint, sold_30 bigint, sold_90 bigint, stock_status string, days_until_empty bigint, consumption_trend string',
    'inventory_report_display': 'product_id bigint, name string, description string, price_text string, quantity int, value_text string, stock_flag string, total_products bigint, total_value_text string, low_stock bigint',
    'inventory_totals': 'total_products bigint, total_value decimal(20,2), low_stock bigint',
    'inventory_valuation': 'product_id bigint, name string, description string, price decimal(10,2), quantity int, total_value decimal(20,2), stock_flag string, is_low boolean',
    'linear_forecast': 'h int, forecast double',
    'linear_trend': 'n bigint, slope double, intercept double',
    'list_products_by_name': 'product_id bigint, name string',
    'list_users_by_name': 'user_id bigint, name string',
    'live_daily_sales': 'day date, sales_count bigint, revenue decimal(20,2)',
    'live_dashboard_kpis': 'today_sales bigint, today_revenue decimal(20,2), total_revenue decimal(20,2), low_stock bigint, total_products bigint',
    'live_product_rankings': 'metric string, position int, product_id bigint, name string, value decimal(20,2)',
    'live_sales_forecast': 'day date, label string, historical bigint, forecast bigint',
    'live_stock_alerts': 'product_id bigint, name string, opening_quantity int, net_units bigint, stock bigint, is_low boolean, sold_7 bigint',
    'load_shop_tables': 'table_name string, row_count bigint',
    'lookup_products': 'product_id bigint, name string, description string, price decimal(10,2), quantity int',
    'lookup_users': 'user_id bigint, username string, name string, role string',
    'low_stock_chart': 'product_id bigint, label string, value bigint',
    'low_stock_products': 'product_id bigint, name string, quantity int, price decimal(10,2)',
    'monthday_index': 'day_of_month int, seasonal_index double',
    'positional_seasonality': 'period int, slot int, seasonal_index double',
    'post_sales': 'cart_id bigint, status string, sale_id bigint, total_amount decimal(10,2), line_count int',
    'price_carts': 'cart_id bigint, line_no int, product_id bigint, quantity int, unit_price decimal(10,2), subtotal decimal(20,2), cart_total decimal(20,2)',
    'product_consumption': 'product_id bigint, sold_7 bigint, sold_30 bigint, sold_90 bigint, sold_all bigint, rate_7 double, rate_30 double, rate_90 double',
    'product_daily_units': 'product_id bigint, day date, label string, units bigint, revenue decimal(20,2)',
    'cashier_forecast': 'user_id bigint, name string, day date, h int, forecast bigint',
    'product_recursive_forecast': 'product_id bigint, day date, h int, forecast double',
    'product_sales_forecast': 'product_id bigint, day date, h int, forecast bigint',
    'product_sales_history': 'product_id bigint, name string, quantity int, sale_item_id bigint, sale_id bigint, units int, sale_date timestamp_ntz',
    'recent_sales': 'sale_id bigint, sale_date timestamp_ntz, total_amount decimal(10,2), cashier_name string',
    'recursive_forecast': 'day date, h int, forecast double',
    'revenue_distribution': 'product_id bigint, name string, revenue decimal(20,2)',
    'revenue_distribution_chart': 'product_id bigint, label string, value decimal(20,2)',
    'sale_receipt': 'sale_id bigint, sale_date timestamp_ntz, total_amount decimal(10,2), cashier_name string, sale_item_id bigint, product_id bigint, product_name string, unit_price decimal(10,2), quantity int, subtotal decimal(10,2)',
    'sales_by_value': 'sale_id bigint, user_id bigint, sale_date timestamp_ntz, total_amount decimal(10,2), cashier_name string',
    'sales_containing_product': 'sale_id bigint, user_id bigint, sale_date timestamp_ntz, total_amount decimal(10,2)',
    'sales_forecast': 'day date, h int, forecast bigint',
    'sales_forecast_timeline': 'day date, label string, historical bigint, forecast bigint',
    'sales_in_period': 'sale_id bigint, user_id bigint, sale_date timestamp_ntz, total_amount decimal(10,2), cashier_name string',
    'sales_patterns': 'average_daily_sales double, trend double, volatility double, growth_rate double, weekly_pattern map<int,double>, monthly_pattern map<int,double>',
    'sales_report': 'sale_id bigint, sale_item_id bigint, sale_date timestamp_ntz, cashier string, product string, quantity int, subtotal decimal(10,2), total_amount decimal(10,2)',
    'sales_report_display': 'sale_id bigint, sale_item_id bigint, date_text string, cashier string, product string, quantity int, subtotal_text string, total_text string, total_sales bigint, total_revenue_text string, total_units bigint, caption string',
    'sales_report_totals': 'total_sales bigint, total_revenue decimal(20,2), total_units bigint',
    'sales_with_cashier': 'sale_id bigint, user_id bigint, sale_date timestamp_ntz, total_amount decimal(10,2), cashier_name string',
    'search_products': 'product_id bigint, name string, description string, price decimal(10,2), quantity int',
    'search_results_json': 'json string',
    'search_sales': 'sale_id bigint, user_id bigint, sale_date timestamp_ntz, total_amount decimal(10,2), cashier_name string',
    'search_sellable_products': 'product_id bigint, name string, price decimal(10,2), quantity int',
    'search_users': 'user_id bigint, username string, name string, role string',
    'seeded_sales_forecast': 'day date, h int, forecast bigint',
    'sellable_products': 'product_id bigint, name string, description string, price decimal(10,2), quantity int',
    'suggest_products': 'product_id bigint, name string',
    'suggest_users': 'user_id bigint, username string, name string',
    'summary_payload': 'sales struct<labels:array<string>,counts:array<bigint>,revenue:array<decimal(20,2)>>, top_products struct<labels:array<string>,units:array<bigint>>, inventory struct<labels:array<string>,stock:array<int>>',
    'top_products': 'product_id bigint, name string, units bigint',
    'top_products_filtered': 'product_id bigint, name string, units bigint',
    'top_stock': 'product_id bigint, name string, quantity int',
    'trend_indicators': 'linear_trend double, exponential_trend double',
    'update_products': 'product_id bigint, seq bigint, status string, name string, description string, price decimal(10,2), quantity int',
    'update_users': 'user_id bigint, seq bigint, status string, username string, name string, role string',
    'validate_cart_lines': 'cart_id bigint, line_no int, user_id bigint, sale_date timestamp_ntz, product_id bigint, quantity int, subtotal decimal(10,2)',
    'bought_together': 'product_id bigint, position int, other_id bigint, other_name string, sales_together bigint, share double',
    'catalogue_history': 'product_id bigint, version int, name string, description string, price decimal(10,2), quantity int, valid_from timestamp_ntz, valid_to timestamp_ntz',
    'refresh_sales_summary': 'day date, user_id bigint, product_id bigint, sales bigint, line_count bigint, units bigint, revenue decimal(20,2)',
    'stock_history': 'product_id bigint, day date, opening_stock bigint, units_sold bigint, units_received bigint, closing_stock bigint',
    'close_day': 'table_name string, rows_before bigint, rows_after bigint, amount_before decimal(38,2), amount_after decimal(38,2)',
    'dashboard_document': 'today_sales bigint, today_revenue string, total_revenue string, low_stock bigint, total_products bigint, recent_sales array<struct<sale_id:bigint,cashier:string,date_text:string,total_text:string>>, low_stock_products array<struct<product_id:bigint,name:string,price_text:string,quantity:int>>',
    'forecast_backtest': 'method string, h int, origins bigint, mean_absolute_error double',
    'live_day_rollover': 'day date, today_sales bigint, today_revenue decimal(20,2), sales_30 bigint, revenue_30 decimal(20,2), next_forecast bigint',
    'live_restocking': 'product_id bigint, name string, opening_quantity int, units_sold bigint, units_received bigint, stock bigint, is_low boolean',
    'reconcile_sales': 'sale_id bigint, status string, sale_date timestamp_ntz, total_amount decimal(10,2), line_count bigint, line_total decimal(20,2), difference decimal(20,2)',
    'sales_documents': 'sale_id bigint, list_date string, receipt_date string, cashier string, total_text string, lines array<struct<product:string,unit_price:string,quantity:int,subtotal:string>>',
    'undercharged_lines': 'sale_item_id bigint, sale_id bigint, user_id bigint, sale_date timestamp_ntz, product_id bigint, quantity int, subtotal decimal(10,2), usual_price decimal(10,2), shortfall decimal(20,2)',
    'void_sales': 'sale_id bigint, status string, lines_removed bigint, units_restored bigint',
    'volatility': 'n bigint, mean double, cv double',
    'weekday_index': 'weekday int, seasonal_index double',
}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_columns_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert _ddl(df.schema) == EXPECTED[name]
    df.write.format("noop").mode("overwrite").save()
