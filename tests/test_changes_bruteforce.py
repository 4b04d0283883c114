"""Batch changes at sf0.01 against pandas versions of the same rules."""

from __future__ import annotations

import os
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pandas as pd
import pytest

from tillsight.operators import changes as ch
from tillsight.sources.tables import load_tables, read_table


TRIM = " \t\n\r\x00\x0b"


def form_int(s):
    if s is None or pd.isna(s):
        return 0
    m = re.match(r"^[ \t\n\r\x0b\f]*([+-]?[0-9]+)", s)
    return max(min(int(m.group(1)), 2**31 - 1), -(2**31)) if m else 0


def form_money(s):
    if s is None or pd.isna(s):
        return Decimal("0.00")
    m = re.match(r"^[ \t\n\r\x0b\f]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))", s)
    if not m:
        return Decimal("0.00")
    value = Decimal(m.group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("100000000") else Decimal("0.00")


def trim(s):
    return None if s is None or (not isinstance(s, str) and pd.isna(s)) else s.strip(TRIM)


@pytest.fixture(scope="module")
def root(sf001):
    return sf001


def frame(root, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')").df()


def test_post_sales(spark, root):
    t = load_tables(spark, root)
    out = ch.post_sales(t, read_table(spark, root, "cart_lines"))
    got = {r.cart_id: (r.status, r.sale_id, r.total_amount, r.line_count) for r in out.result.collect()}
    carts = frame(root, "cart_lines").drop_duplicates(["cart_id", "line_no"]).sort_values(["cart_id", "line_no"])
    staff = set(frame(root, "staff").user_id)
    inventory = set(frame(root, "inventory").product_id)
    headers = frame(root, "sale_headers")
    items = frame(root, "sale_items")
    carts["pid"] = carts.product_id.map(form_int)
    carts["qty"] = carts.quantity.map(form_int)
    carts["sub"] = carts.subtotal.map(form_money)
    carts["valid"] = (carts.pid > 0) & (carts.qty > 0)
    want = {}
    posted = []
    for cart_id, grp in carts.groupby("cart_id"):
        valid = grp[grp.valid]
        first = grp.iloc[0]
        if valid.empty:
            want[cart_id] = ("empty", None, None, 0)
        elif first.user_id not in staff or not set(valid.pid) <= inventory:
            want[cart_id] = ("rejected", None, None, len(valid))
        else:
            want[cart_id] = ("posted", None, sum(valid["sub"], Decimal("0.00")), len(valid))
            posted.append((first.sale_date, cart_id))
    next_id = int(headers.sale_id.max())
    for i, (_, cart_id) in enumerate(sorted(posted), start=1):
        s, _, total, n = want[cart_id]
        want[cart_id] = (s, next_id + i, total, n)
    assert got == want
    new_items = out.tables["sale_items"].where(f"sale_item_id > {int(items.sale_item_id.max())}").collect()
    assert len(new_items) == sum(w[3] for w in want.values() if w[0] == "posted")
    stock = {r.product_id: r.quantity for r in out.tables["inventory"].collect()}
    before = frame(root, "inventory").set_index("product_id").quantity.to_dict()
    sold = {}
    for r in new_items:
        sold[r.product_id] = sold.get(r.product_id, 0) + r.quantity
    assert stock == {p: q - sold.get(p, 0) for p, q in before.items()}


def test_void_sales(spark, root):
    t = load_tables(spark, root)
    out = ch.void_sales(t, read_table(spark, root, "sale_voids"))
    got = {r.sale_id: tuple(r)[1:] for r in out.result.collect()}
    voids, headers, items = frame(root, "sale_voids"), frame(root, "sale_headers"), frame(root, "sale_items")
    inventory = set(frame(root, "inventory").product_id)
    want = {}
    for sid in set(voids.sale_id):
        if sid in set(headers.sale_id):
            lines = items[items.sale_id == sid]
            want[sid] = ("voided", len(lines), int(lines[lines.product_id.isin(inventory)].quantity.sum()))
        else:
            want[sid] = ("unknown", 0, 0)
    assert got == want
    assert out.tables["sale_headers"].count() == len(headers) - sum(1 for w in want.values() if w[0] == "voided")


def test_product_changes(spark, root):
    t = load_tables(spark, root)
    changes = read_table(spark, root, "product_changes")
    pc, inv, items = frame(root, "product_changes"), frame(root, "inventory"), frame(root, "sale_items")
    adds = pc[pc.op == "add"].sort_values("seq")
    base = int(inv.product_id.max())
    want_adds = {
        r.seq: (base + i, trim(r["name"]) or "", trim(r.description) or "", form_money(r.price), form_int(r.quantity))
        for i, (_, r) in enumerate(adds.iterrows(), start=1)
    }
    got_adds = {r.seq: tuple(r)[1:] for r in ch.add_products(t, changes).result.collect()}
    assert got_adds == want_adds
    ups = pc[(pc.op == "update") & pc.product_id.notna()].sort_values("seq").groupby("product_id").last()
    got_ups = {r.product_id: (r.seq, r.status, r.quantity) for r in ch.update_products(t, changes).result.collect()}
    known = set(inv.product_id)
    want_ups = {int(pid): (int(r.seq), "updated" if pid in known else "unknown",
                           form_int(r.quantity) if pid in known else None) for pid, r in ups.iterrows()}
    assert got_ups == want_ups
    dels = set(pc[(pc.op == "delete") & pc.product_id.notna()].product_id.astype(int))
    sold = set(items.product_id)
    want_dels = {p: "refused" if p in sold else ("deleted" if p in known else "unknown") for p in dels}
    assert {r.product_id: r.status for r in ch.delete_products(t, changes).result.collect()} == want_dels


def test_user_changes(spark, root):
    t = load_tables(spark, root)
    changes = read_table(spark, root, "user_changes")
    uc, staff, headers = frame(root, "user_changes"), frame(root, "staff"), frame(root, "sale_headers")
    taken = {u.lower() for u in staff.username}
    base, want = int(staff.user_id.max()), {}
    for _, r in uc[uc.op == "add"].sort_values("seq").iterrows():
        u, n = trim(r.username), trim(r["name"])
        role = "Admin" if r.role == "Admin" else "Cashier"
        if u in (None, "", "0") or n in (None, "", "0"):
            want[r.seq] = ("refused_blank", None, u, n, role)
        elif u.lower() in taken:
            want[r.seq] = ("refused_taken", None, u, n, role)
        else:
            base += 1
            taken.add(u.lower())
            want[r.seq] = ("added", base, u, n, role)
    got = {r.seq: tuple(r)[1:] for r in ch.add_users(t, changes).result.collect()}
    assert got == want
    known = set(staff.user_id)
    active = set(headers.user_id)
    dels = set(uc[(uc.op == "delete") & uc.user_id.notna()].user_id.astype(int))
    want_dels = {u: "refused" if u in active else ("deleted" if u in known else "unknown") for u in dels}
    assert {r.user_id: r.status for r in ch.delete_users(t, changes).result.collect()} == want_dels
    ups = uc[(uc.op == "update") & uc.user_id.notna()].sort_values("seq").groupby("user_id").last()
    got_ups = {r.user_id: tuple(r)[1:] for r in ch.update_users(t, changes).result.collect()}
    names = staff.set_index("user_id").username.to_dict()
    want_ups = {}
    for uid, r in ups.iterrows():
        hit = uid in known
        want_ups[int(uid)] = (int(r.seq), "updated" if hit else "unknown", names.get(uid),
                              (trim(r["name"]) or "") if hit else None,
                              ("Admin" if r.role == "Admin" else "Cashier") if hit else None)
    assert got_ups == want_ups



def _apply_in_order(pc, inv, items):
    """The batch applied one row at a time, as a till back office would."""
    stock = {int(r.product_id): (r["name"], r.description, Decimal(str(r.price)).quantize(Decimal("0.01")),
                                 int(r.quantity)) for _, r in inv.iterrows()}
    sold = set(items.product_id)
    next_id = int(inv.product_id.max())
    status = {}
    for _, r in pc.sort_values("seq").iterrows():
        cleaned = (trim(r["name"]) or "", trim(r.description) or "", form_money(r.price), form_int(r.quantity))
        pid = None if pd.isna(r.product_id) else int(r.product_id)
        if r.op == "add":
            next_id += 1
            stock[next_id] = cleaned
            status[r.seq] = "added"
        elif r.op == "update":
            if pid in stock:
                stock[pid] = cleaned
                status[r.seq] = "updated"
            else:
                status[r.seq] = "unknown"
        elif pid is not None and pid in sold:
            status[r.seq] = "refused"
        elif pid in stock:
            del stock[pid]
            status[r.seq] = "deleted"
        else:
            status[r.seq] = "unknown"
    return status, stock


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mixed_catalogue_batch_equals_sequential_application(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    t = load_tables(spark, root)
    out = ch.apply_catalogue_changes(t, read_table(spark, root, "product_changes"))
    want_status, want_stock = _apply_in_order(frame(root, "product_changes"), frame(root, "inventory"),
                                              frame(root, "sale_items"))
    assert {r.seq: r.status for r in out.result.collect()} == want_status
    got_stock = {r.product_id: (r.name, r.description, r.price, r.quantity) for r in out.tables["inventory"].collect()}
    assert set(got_stock) == set(want_stock)
    edited = {int(p) for p in frame(root, "product_changes").product_id.dropna()}
    for pid in edited & set(got_stock):
        g, w = got_stock[pid], want_stock[pid]
        assert (g[2], g[3]) == (w[2], w[3]), pid
