"""Closing a day: the steps follow each other, and the four tables are published together or not at all."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from tests.conftest import assert_same_rows
from tillsight import schema as S
from tillsight.operators import changes as ch
from tillsight.operators import closing
from tillsight.plans import jobs
from tillsight.sources import store
from tillsight.sources.tables import load_tables, read_table, table_path

FEEDS = ("sale_voids", "cart_lines", "product_changes", "user_changes")


def test_equals_the_single_jobs_one_after_the_other(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = {r.table_name: r for r in jobs.close_day(spark, root, target).collect()}

    t, (voids, carts, products, users) = load_tables(spark, root), [read_table(spark, root, name) for name in FEEDS]
    for step, feed in ((ch.void_sales, voids), (ch.post_sales, carts), (ch.apply_catalogue_changes, products),
                       (ch.add_users, users), (ch.update_users, users), (ch.delete_users, users)):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for name, df in step(t, feed).tables.items():
            t = t.replace(**{name: spark.read.parquet(store.write_table(df, folder, name))})
    new = load_tables(spark, store.published_folder(spark, target))
    for name in S.SHOP_TABLES:
        assert_same_rows(new.table(name).collect(), t.table(name).collect())
        assert rows[name].rows_before == read_table(spark, root, name).count() and rows[name].rows_after == t.table(name).count()
    assert rows["staff"].amount_after is None
    assert rows["sale_headers"].amount_after == t.sale_headers.agg({"total_amount": "sum"}).first()[0]
    problems = spark.read.parquet(table_path(store.published_folder(spark, target), "problems")).collect()
    assert "apply_catalogue_changes" in {r.step for r in problems} and all(r.reason for r in problems)


def test_nothing_to_do_changes_nothing(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    empty = [spark.createDataFrame([], S.FEEDS[name]) for name in FEEDS]
    after, problems = closing.close_day(t, *empty, materialize=lambda df: df.checkpoint())
    assert closing.balance(after, "x").collect() == closing.balance(t, "x").collect() and problems.count() == 0


def test_failure_between_two_tables_leaves_the_old_version(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = lambda n: {name: spark.range(n) for name in S.SHOP_TABLES}
    first = store.publish_together(spark, root, tables(1))
    write = store.write_table

    def fail_at_lines(df, folder, name):
        if name == "sale_items":
            raise OSError("disk full")
        return write(df, folder, name)

    monkeypatch.setattr(store, "write_table", fail_at_lines)
    with pytest.raises(OSError):
        store.publish_together(spark, root, tables(2))
    assert store.published_folder(spark, root) == first
    monkeypatch.undo()
    second = store.publish_together(spark, root, tables(3))
    assert store.published_folder(spark, root) == second != first
    assert all(spark.read.parquet(table_path(second, name)).count() == 3 for name in S.SHOP_TABLES)


def test_invalid_lines_never_reject_a_cart(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    product, cashier = t.inventory.first().product_id, t.staff.first().user_id
    at = t.sale_headers.first().sale_date
    # made-up till entries: a good line beside lines without product or quantity and with numbers that fit no column
    lines = [(1, 1, cashier, at, str(product), "2", "3.00"), (1, 2, cashier, at, str(product), "0", "100000000.00"),
             (1, 3, cashier, at, "0", "9" * 30, "1"), (2, 1, cashier, at, str(product), "1", "100000000.00")]
    got = {r.cart_id: (r.status, r.total_amount) for r in ch.post_sales(t, spark.createDataFrame(lines, S.CART_LINES)).result.collect()}
    assert got == {1: ("posted", Decimal("3.00")), 2: ("rejected", None)}
