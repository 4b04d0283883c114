"""Catalogue versions, daily stock and the sales summary against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.test_changes_bruteforce import form_int, form_money, frame, trim
from tillsight.operators import changes as ch
from tillsight.operators import summary
from tillsight.plans import jobs
from tillsight.sources import days as by_day
from tillsight.sources.tables import load_tables, read_table


def _versions(changes, inventory, items):
    """The batch applied row by row; per product, every version with the times it held."""
    history = {r.product_id: [[r["name"], r.description, r.price, r.quantity, None, None]] for r in inventory}
    standing, sold, last = set(history), {r.product_id for r in items}, max(history)
    for r in sorted(changes, key=lambda r: r.seq):
        values = [trim(r["name"]) or "", trim(r.description) or "", form_money(r.price), form_int(r.quantity), r.changed_at, None]
        if r.op == "add":
            last += 1
            history[last] = [values]
            standing.add(last)
        elif r.product_id in standing and r.op == "update":
            history[r.product_id][-1][-1] = r.changed_at
            history[r.product_id].append(values)
        elif r.product_id in standing and r.op == "delete" and r.product_id not in sold:
            history[r.product_id][-1][-1] = r.changed_at
            standing.remove(r.product_id)
    return [(p, n, *v) for p, versions in history.items() for n, v in enumerate(versions, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_versions(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    changes, inventory = (read_table(spark, root, name).collect() for name in ("product_changes", "inventory"))
    items = read_table(spark, root, "sale_items").select("product_id").distinct().collect()
    history = jobs.catalogue_history(spark, root)
    assert_same_rows(history.collect(), _versions(changes, inventory, items))
    left = ch.apply_catalogue_changes(load_tables(spark, root), read_table(spark, root, "product_changes")).tables["inventory"]
    assert_same_rows(history.where("valid_to is null").select(*left.columns).collect(), left.collect())


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_stock_ends_where_the_live_view_does(spark, data_dir, zone):
    root = os.path.join(data_dir, "odd")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = sorted(jobs.stock_history(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(rows, jobs.stock_history(spark, root).collect())
    stock = {r.product_id: r.quantity for r in read_table(spark, root, "inventory").collect()}
    for r in rows:
        assert r.opening_stock == stock[r.product_id]
        stock[r.product_id] = r.opening_stock - r.units_sold + r.units_received
        assert r.closing_stock == stock[r.product_id]
    assert stock == {r.product_id: r.stock for r in jobs.live_restocking(spark, root).collect()}


def _summed(headers, items):
    sales = {r.sale_id: (r.sale_date.date(), r.user_id) for r in headers}
    lines = defaultdict(list)
    for r in items:
        if r.sale_id in sales:
            lines[(*sales[r.sale_id], r.product_id)].append(r)
    return [(*k, len({r.sale_id for r in v}), len(v), sum(r.quantity for r in v), sum((r.subtotal for r in v), Decimal(0))) for k, v in lines.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_summary_equals_one_built_anew(spark, data_dir, folder):
    root, target = os.path.join(data_dir, folder), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = jobs.refresh_sales_summary(spark, root, target)
    t = load_tables(spark, root)
    t = t.replace(**ch.void_sales(t, read_table(spark, root, "sale_voids")).tables)
    t = t.replace(**ch.post_sales(t, read_table(spark, root, "cart_lines")).tables)
    assert_same_rows(found.collect(), _summed(t.sale_headers.collect(), t.sale_items.collect()))
    # Only days with a voided or posted sale were written a second time.
    written = pd.DataFrame(spark.read.parquet(f"{target}/sales_summary_days.parquet").collect(), columns=["day", "number", "batch"])
    again = set(written[written.number == 2].day)
    assert again and len(again) < written.day.nunique()


def test_a_day_can_become_empty_and_a_failed_update_does_not_count(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def table(*rows):
        return spark.createDataFrame([(dt.date.fromisoformat(d), 1, 1, 1, 1, n, Decimal(n)) for d, n in rows], summary.SUMMARY)

    read = lambda days=None: sorted((str(r.day), r.units) for r in by_day.read_days(spark, target, "s", summary.SUMMARY, days).collect())
    first = table(("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-03", 3))
    by_day.replace_days(first, first, target, "s")
    by_day.replace_days(table(("2024-01-02", 5)), first.where("units > 1"), target, "s")
    assert read() == [("2024-01-01", 1), ("2024-01-02", 5)] and read(table(("2024-01-01", 0))) == [("2024-01-01", 1)]
    with pytest.raises(Exception):  # the rows are written, but the list of days can't be computed
        by_day.replace_days(table(("2024-01-01", 9)), first.withColumn("day", F.raise_error(F.lit("made to fail"))), target, "s")
    assert read() == [("2024-01-01", 1), ("2024-01-02", 5)]
