"""Typed scans, publishing, creating and seeding tables."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from tillsight import schema as S
from tillsight.sources import store
from tillsight.sources.tables import SchemaMismatch, conform, load_tables, read_table


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "a", "b")], "user_id long, username string, name string")
    with pytest.raises(SchemaMismatch, match="missing column role"):
        conform(df, S.STAFF, "staff")


def test_mistyped_column_fails(spark):
    df = spark.createDataFrame([(1, "x", "d", "2.50", 3)], "product_id long, name string, description string, price string, quantity int")
    with pytest.raises(SchemaMismatch, match="price"):
        conform(df, S.INVENTORY, "inventory")


def test_password_dropped_and_widening_accepted(spark):
    df = spark.createDataFrame([(1, "a", "A", "hash", "Admin")], "user_id int, username string, name string, password string, role string")
    out = conform(df, S.STAFF, "staff")
    assert out.columns == ["user_id", "username", "name", "role"]
    assert out.schema["user_id"].dataType == S.STAFF["user_id"].dataType


def test_publish_keeps_every_row(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shop"
    counts = {r.table_name: r.row_count for r in store.publish_tables(spark, src, target).collect()}
    for name in S.SHOP_TABLES:
        assert counts[name] == spark.read.parquet(f"{src}/{name}.parquet").count()
        assert read_table(spark, target, name).schema == S.SHOP_TABLES[name]


def test_init_creates_seeds_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shop"
    added = sorted(tuple(r) for r in store.init_shop_tables(spark, root).collect())
    t = load_tables(spark, root)
    assert [tuple(r) for r in t.staff.collect()] == [(1, "admin", "System Administrator", "Admin")]
    stock = sorted((r.product_id, r.name, r.price, r.quantity) for r in t.inventory.collect())
    assert stock[0] == (1, "Chocolate Bar", Decimal("2.50"), 100) and len(stock) == 5
    assert {(a, b) for a, b, _ in added} == {("staff", 1)} | {("inventory", i) for i in range(1, 6)}
    assert store.init_shop_tables(spark, root).count() == 0
    assert t.sale_headers.count() == 0 and t.sale_items.count() == 0


def test_seed_respects_existing_admin_and_catalogue(spark):
    staff = spark.createDataFrame([(7, "ADMIN", "Boss", "Admin")], S.STAFF)
    inventory = spark.createDataFrame([(3, "x", None, Decimal("1.00"), 1)], S.INVENTORY)
    new_staff, new_products = store.seed_rows(staff, inventory)
    assert new_staff.count() == 0 and new_products.count() == 0
    empty_staff = spark.createDataFrame([(7, "boss", "Boss", "Admin")], S.STAFF)
    assert [r.user_id for r in store.seed_rows(empty_staff, inventory)[0].collect()] == [8]


def test_day_partitions_prune_day_range_reads(spark, data_dir):
    import contextlib
    import datetime as dt
    import io

    from tests.conftest import assert_same_rows

    src = f"{data_dir}/sf0.001"
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shop"
    store.publish_tables(spark, src, target, partition_days=True).collect()
    parted, plain = load_tables(spark, target), load_tables(spark, src)
    first, last = dt.date(2024, 6, 1), dt.date(2024, 6, 30)
    got = parted.sales_in_days(first, last)
    assert got.columns == ["sale_id", "user_id", "sale_date", "total_amount"]
    assert_same_rows(got.collect(), plain.sales_in_days(first, last).collect())
    assert parted.sale_headers.count() == plain.sale_headers.count()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain("formatted")
    assert "PartitionFilters: [isnotnull(sale_day" in buf.getvalue()
    assert "2024-06-01" in buf.getvalue().split("PartitionFilters:")[1].split("\n")[0]


@pytest.mark.parametrize("job", ["top_products", "revenue_distribution", "product_daily_units", "product_consumption",
                                 "inventory_forecast", "inventory_forecast_all", "product_sales_forecast",
                                 "daily_sales", "sales_forecast_timeline", "cashier_sales_patterns",
                                 "product_sales_history", "sales_in_period", "search_sales"])
def test_jobs_agree_on_day_partitioned_tables(spark, data_dir, job, partitioned_copy):
    from tests.conftest import assert_same_rows
    from tillsight.plans import jobs

    src = f"{data_dir}/sf0.01"
    fn = getattr(jobs, job)
    assert_same_rows(fn(spark, partitioned_copy).collect(), fn(spark, src).collect())


def test_filtered_top_products_on_day_partitions(spark, data_dir, partitioned_copy):
    from tests.conftest import assert_same_rows
    from tillsight.plans import jobs

    src = f"{data_dir}/sf0.01"
    for params in ({"user_id": 2}, {"product_id": 3, "date_from": "2024-06-10", "date_to": "2024-06-20"}):
        assert_same_rows(jobs.top_products_filtered(spark, partitioned_copy, **params).collect(),
                         jobs.top_products_filtered(spark, src, **params).collect())


@pytest.fixture(scope="module")
def partitioned_copy(spark, data_dir):
    import shutil

    src = f"{data_dir}/sf0.01"
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shop"
    store.publish_tables(spark, src, target, partition_days=True).collect()
    for feed in ("cart_lines", "product_changes", "user_changes", "sale_voids", "stock_movements"):
        shutil.copy(f"{src}/{feed}.parquet", f"{target}/{feed}.parquet")
    return target
