"""Expected results on the small shop, worked out by hand from the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.shop import AS_OF, cart_frame, shop
from tillsight.operators import changes as ch
from tillsight.operators import charts, inventory, sales, search
from tillsight import schema as S


@pytest.fixture(scope="module")
def t(spark):
    return shop(spark)


def test_dashboard_kpis(t):
    row = sales.dashboard_kpis(t, AS_OF).first()
    assert tuple(row) == (1, Decimal("8.00"), Decimal("117.00"), 4, 10)


def test_daily_sales_leaves_out_today(t):
    rows = sales.daily_sales(t, AS_OF).collect()
    assert len(rows) == 30
    assert rows[0].day == dt.date(2024, 3, 29) and rows[-1].day == dt.date(2024, 4, 27)
    nonzero = [(r.day.isoformat(), r.sales_count, r.revenue) for r in rows if r.sales_count]
    assert nonzero == [("2024-03-29", 1, Decimal("30.00")), ("2024-04-21", 1, Decimal("10.00")),
                       ("2024-04-27", 2, Decimal("54.50"))]
    assert rows[0].label == "Mar 29"


def test_report_totals_and_inventory_totals(t):
    assert tuple(sales.sales_report_totals(t).first()) == (8, Decimal("117.00"), 42)
    assert tuple(inventory.inventory_totals(t).first()) == (10, Decimal("858.50"), 4)


def test_distinct_cashiers(t):
    names = [r.cashier_name for r in sales.distinct_cashiers(t).collect()]
    assert names == ["Ana Cruz", "ben O'Neil", "Store Admin"]


def test_low_stock_and_rankings(t):
    low = [r.product_id for r in sales.low_stock_products(t).collect()]
    assert low == [10, 6, 9, 7]
    top = [(r.product_id, r.units) for r in sales.top_products(t, AS_OF).collect()]
    assert top == [(1, 10), (7, 8), (10, 7), (3, 6), (6, 2)]
    rev = [(r.product_id, r.revenue) for r in sales.revenue_distribution(t, AS_OF).collect()]
    assert rev == [(10, Decimal("35.00")), (7, Decimal("32.00")), (1, Decimal("25.00")), (6, Decimal("6.00")),
                   (3, Decimal("4.50"))]


def test_presets_and_bands(t):
    assert [r.sale_id for r in search.sales_in_period(t, AS_OF, "week").collect()] == [8]
    assert sorted(r.sale_id for r in search.sales_in_period(t, AS_OF, "month").collect()) == [5, 6, 7, 8]
    assert [r.sale_id for r in search.sales_in_period(t, AS_OF, "today").collect()] == [8]
    assert [r.sale_id for r in search.sales_by_value(t, "high").collect()] == [6]
    assert sorted(r.sale_id for r in search.sales_by_value(t, "low").collect()) == [1, 2, 3, 5, 7, 8]


def test_stock_levels(t):
    assert [r.product_id for r in search.stock_level_products(t, "low_stock").collect()] == [7]
    assert sorted(r.product_id for r in search.stock_level_products(t, "out_of_stock").collect()) == [6, 9]
    assert 10 not in [r.product_id for r in search.stock_level_products(t, "in_stock").collect()]


def test_like_search_versus_literal_browse(t):
    assert sorted(r.product_id for r in search.search_products(t, "o%d").collect()) == [3, 8, 10]
    assert search.browse_products(t, "o%d").count() == 0
    assert [r.product_id for r in search.browse_products(t, "100%").collect()] == [7]


def test_accents_are_not_ignored(t):
    assert search.suggest_users(t, "zoe").count() == 1
    assert search.suggest_products(t, "eclair").count() == 0
    assert [r.product_id for r in search.suggest_products(t, "écl").collect()] == [7]


def test_receipt_uses_todays_price(t):
    row = sales.sale_receipt(t, [2]).first()
    assert (row.unit_price, row.quantity, row.subtotal) == (Decimal("2.50"), 4, Decimal("8.00"))


def test_inventory_forecast(t):
    rows = [tuple(r) for r in inventory.inventory_forecast(t, AS_OF).collect()]
    got = [(r[0], r[2], r[3], r[4], r[5], r[6], r[7], r[8]) for r in rows]
    assert got == [
        (10, -2, 7, 7, 7, "Low Stock", -2, "Increasing"),
        (6, 0, 0, 2, 2, "Out of Stock", 0, "Decreasing"),
        (9, 0, 0, 0, 0, "No Sales", 0, "No Sales"),
        (7, 9, 2, 8, 8, "Low Stock", 32, "Stable"),
        (8, 10, 0, 0, 0, "Medium Stock", 999, "No Sales"),
        (4, 80, 0, 0, 0, "No Sales", 999, "No Sales"),
        (1, 100, 10, 10, 14, "Well Stocked", 70, "Increasing"),
        (5, 120, 0, 0, 0, "No Sales", 999, "No Sales"),
    ]
    everything = inventory.inventory_forecast(t, AS_OF, k=None)
    assert everything.count() == 10


def test_post_sales(spark, t):
    carts = cart_frame(spark, [
        (1, 1, 2, "2024-04-28 15:00:00", "7", "6", "24.00"),
        (1, 2, 2, "2024-04-28 15:00:00", "7", "6", "24.00"),
        (1, 3, 2, "2024-04-28 15:00:00", "0", "1", "1.00"),
    ])
    out = ch.post_sales(t, carts)
    row = out.result.first()
    assert (row.status, row.sale_id, row.total_amount, row.line_count) == ("posted", 9, Decimal("48.00"), 2)
    items = sorted(r.sale_item_id for r in out.tables["sale_items"].where("sale_id = 9").collect())
    assert items == [12, 13]
    assert out.tables["inventory"].where("product_id = 7").first().quantity == -3


def test_post_rejects_whole_cart_on_unknown_product(spark, t):
    carts = cart_frame(spark, [
        (1, 1, 2, "2024-04-28 15:00:00", "1", "1", "2.50"),
        (1, 2, 2, "2024-04-28 15:00:00", "99", "1", "1.00"),
    ])
    out = ch.post_sales(t, carts)
    assert out.result.first().status == "rejected"
    assert out.tables["sale_headers"].count() == 8
    assert out.tables["sale_items"].count() == 11
    assert out.tables["inventory"].where("product_id = 1").first().quantity == 100


def test_void_sale(spark, t):
    out = ch.void_sales(t, spark.createDataFrame([(1, 7, 1, ts_()), (2, 7, 1, ts_()), (3, 99, 1, ts_())], S.SALE_VOIDS))
    res = {r.sale_id: (r.status, r.lines_removed, r.units_restored) for r in out.result.collect()}
    assert res == {7: ("voided", 2, 6), 99: ("unknown", 0, 0)}
    assert out.tables["inventory"].where("product_id = 3").first().quantity == 206
    assert out.tables["sale_items"].where("sale_item_id in (9, 10)").count() == 0
    assert out.tables["sale_headers"].where("sale_id = 7").count() == 0


def ts_():
    return dt.datetime(2024, 4, 28, 18, 0, 0)


def test_delete_products_and_users(spark, t):
    pc = spark.createDataFrame(
        [(1, "delete", 8, None, None, None, None, ts_()), (2, "delete", 9, None, None, None, None, ts_())],
        S.PRODUCT_CHANGES,
    )
    res = {r.product_id: r.status for r in ch.delete_products(t, pc).result.collect()}
    assert res == {8: "refused", 9: "deleted"}
    uc = spark.createDataFrame(
        [(1, "delete", 1, None, None, None, ts_()), (2, "delete", 5, None, None, None, ts_())], S.USER_CHANGES
    )
    out = ch.delete_users(t, uc)
    assert {r.user_id: r.status for r in out.result.collect()} == {1: "refused", 5: "deleted"}
    assert sorted(r.user_id for r in out.tables["staff"].collect()) == [1, 2, 3, 4]


def test_check_constraints_finds_negative_stock(t):
    rows = [tuple(r) for r in ch.check_constraints(t).collect()]
    assert rows == [("inventory", "min_stock", 10)]


def test_chart_placeholders(spark, t):
    empty = t.replace(inventory=t.inventory.where("quantity >= 10"))
    rows = [tuple(r) for r in charts.low_stock_chart(empty).collect()]
    assert rows == [(None, "Well Stocked", 100)]
    later = charts.revenue_distribution_chart(t, dt.date(2025, 1, 1)).collect()
    assert [tuple(r) for r in later] == [(None, "No Sales", Decimal("100.00"))]


def test_chart_documents(t):
    import json

    docs = {r.type: json.loads(r.payload) for r in charts.chart_documents(t, AS_OF).collect()}
    assert set(docs) == {"sales_revenue", "top_products", "sales_forecast", "inventory_forecast", "low_stock",
                         "revenue_distribution"}
    assert docs["top_products"]["units"] == [10, 8, 7, 6, 2]
    timeline = docs["sales_forecast"]
    assert len(timeline["labels"]) == 60 and timeline["historical"][30] is None and timeline["forecast"][0] is None
    assert docs["inventory_forecast"]["days_until_empty"][:2] == [-2, 0]


def test_search_sales_like_and_day(t):
    ids = [r.sale_id for r in search.search_sales(t, "ana").collect()]
    assert ids == [8, 6, 5, 3, 2]
    assert [r.sale_id for r in search.search_sales(t, "", day=dt.date(2024, 4, 27)).collect()] == [7, 6]
    assert search.search_sales(t, "back\\slash").count() == 0


def test_browse_sorts(t):
    assert [r.sale_id for r in search.browse_sales(t, "", sort="amount_high").collect()][:2] == [6, 4]
    assert [r.sale_id for r in search.browse_sales(t, "", cashier="Ana Cruz", sort="sale_id").collect()] == [2, 3, 5, 6, 8]
    assert [r.user_id for r in search.browse_users(t, "an", fields=()).collect()] == []
    assert [r.user_id for r in search.browse_users(t, "", sort="username").collect()] == [4, 1, 2, 3, 5]
    names = [r.product_id for r in search.browse_products(t, "", sort="price_high").collect()]
    assert names[:2] == [10, 7]


def test_product_daily_units_sum(t):
    rows = sales.product_daily_units(t, AS_OF).collect()
    assert len(rows) == 10 * 30
    assert sum(r.units for r in rows if r.product_id == 1) == 10


def test_product_sales_history_hides_old_dates(t):
    rows = sales.product_sales_history(t, AS_OF).collect()
    by_item = {r.sale_item_id: r.sale_date for r in rows}
    assert by_item[1] is None and by_item[2] is not None
    unsold = [r for r in rows if r.product_id == 4]
    assert len(unsold) == 1 and unsold[0].sale_item_id is None


def test_add_users_and_updates(spark, t):
    # Made-up staff edits, padded and mis-typed the way a form sends them.
    uc = spark.createDataFrame([
        (1, "add", None, " Kim ", "Kim Lee", "admin", ts_()),
        (2, "add", None, "kim", "Kim Two", "Admin", ts_()),
        (3, "add", None, "ANA", "Other Ana", "Cashier", ts_()),
        (4, "add", None, "0", "Zero", "Cashier", ts_()),
        (5, "add", None, "max", "Max\t", "Admin", ts_()),
        (6, "update", 3, "newname", " Ben O'Neil ", "Admin", ts_()),
        (7, "update", 3, None, None, "Manager", ts_()),
        (8, "update", 42, None, "Nobody", "Admin", ts_()),
    ], S.USER_CHANGES)
    added = {r.seq: (r.status, r.user_id, r.username, r.role) for r in ch.add_users(t, uc).result.collect()}
    assert added == {1: ("added", 6, "Kim", "Cashier"), 2: ("refused_taken", None, "kim", "Admin"),
                     3: ("refused_taken", None, "ANA", "Cashier"), 4: ("refused_blank", None, "0", "Cashier"),
                     5: ("added", 7, "max", "Admin")}
    upd = {r.user_id: tuple(r)[1:] for r in ch.update_users(t, uc).result.collect()}
    assert upd == {3: (7, "updated", "ben", "", "Cashier"), 42: (8, "unknown", None, None, None)}


def test_catalogue_changes(spark, t):
    # Made-up catalogue edits with padded text and loosely typed numbers.
    pc = spark.createDataFrame([
        (1, "add", None, "  New\tBar ", None, "1,234.50", "3abc", ts_()),
        (2, "update", 2, "Gummy Worms", "sour", "2.005", " 40", ts_()),
        (3, "update", 2, "Gummy Snakes", "sour", "2", "41", ts_()),
        (4, "delete", 9, None, None, None, None, ts_()),
        (5, "update", 9, "Ghost", "", "1", "1", ts_()),
        (6, "update", 77, "Nope", "", "1", "1", ts_()),
    ], S.PRODUCT_CHANGES)
    add = ch.add_products(t, pc).result.first()
    assert (add.product_id, add.name, add.description, add.price, add.quantity) == (11, "New\tBar", "", Decimal("1.00"), 3)
    upd = {r.product_id: (r.seq, r.status, r.name, r.price, r.quantity) for r in ch.update_products(t, pc).result.collect()}
    assert upd[2] == (3, "updated", "Gummy Snakes", Decimal("2.00"), 41)
    assert upd[77][1] == "unknown"
    out = ch.apply_catalogue_changes(t, pc)
    status = {r.seq: r.status for r in out.result.collect()}
    assert status == {1: "added", 2: "updated", 3: "updated", 4: "deleted", 5: "unknown", 6: "unknown"}
    final = {r.product_id: r for r in out.tables["inventory"].collect()}
    assert 9 not in final and final[2].name == "Gummy Snakes" and final[11].quantity == 3


def test_price_carts_caps_at_stock(spark, t):
    carts = cart_frame(spark, [
        (1, 1, 2, "2024-04-28 15:00:00", "7", "20", None),
        (1, 2, 2, "2024-04-28 15:00:00", "1", "0", None),
        (1, 2, 2, "2024-04-28 15:00:00", "1", "0", None),
        (1, 3, 2, "2024-04-28 15:00:00", "99", "1", None),
        (2, 1, 2, "2024-04-28 15:00:00", "10", "3", None),
    ])
    rows = {(r.cart_id, r.line_no): (r.quantity, r.subtotal, r.cart_total) for r in ch.price_carts(t, carts).collect()}
    assert rows == {(1, 1): (9, Decimal("36.00"), Decimal("38.50")), (1, 2): (1, Decimal("2.50"), Decimal("38.50")),
                    (2, 1): (-2, Decimal("-10.00"), Decimal("-10.00"))}


def test_validate_cart_lines(spark):
    carts = cart_frame(spark, [
        (1, 1, 2, "2024-04-28 15:00:00", " 4", "2.7", "1,234.50"),
        (1, 2, 2, "2024-04-28 15:00:00", "0", "1", "1"),
        (1, 3, 2, "2024-04-28 15:00:00", "3abc", "-1", "1"),
        (2, 1, 2, "2024-04-28 15:00:00", None, None, None),
    ])
    rows = [tuple(r)[4:] for r in ch.validate_cart_lines(carts).collect()]
    assert rows == [(4, 2, Decimal("1.00"))]


def test_stock_deltas_count_each_movement_once(spark, t):
    moves = spark.createDataFrame([
        (1, "sale", 1, 1, 3, Decimal("7.50"), dt.datetime(2024, 4, 28, 10), dt.datetime(2024, 4, 28, 10)),
        (1, "sale", 1, 1, 3, Decimal("7.50"), dt.datetime(2024, 4, 28, 10), dt.datetime(2024, 4, 28, 10)),
        (2, "void", 1, 1, -1, Decimal("-2.50"), dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 4, 28, 11)),
        (3, "sale", 2, 404, 5, Decimal("1.00"), dt.datetime(2024, 4, 28, 10), dt.datetime(2024, 4, 28, 10)),
    ], S.STOCK_MOVEMENTS)
    rows = {r.product_id: tuple(r)[1:] for r in ch.apply_stock_deltas(t.inventory, ch.movement_deltas(moves)).collect()}
    assert rows[1] == (100, 2, 98) and rows[2] == (150, 0, 150) and 404 not in rows


def test_single_figures_agree_with_dashboard(t):
    kpis = sales.dashboard_kpis(t, AS_OF).first()
    assert tuple(sales.today_sales(t, AS_OF).first()) == (kpis.today_sales, kpis.today_revenue)
    assert sales.total_revenue(t).first().total_revenue == kpis.total_revenue
    assert sales.low_stock_count(t).first().low_stock == kpis.low_stock
    assert sales.product_count(t).first().total_products == kpis.total_products
    quiet = sales.today_sales(t, dt.date(2020, 1, 1)).first()
    assert tuple(quiet) == (0, Decimal("0.00"))


def test_collated_name_order(t):
    from tillsight.functions.text import name_key

    names = [r.name for r in t.inventory.orderBy(name_key("name", "UNICODE_CI"), "product_id").collect()]
    assert names.index("Éclair") < names.index("Fudge")
