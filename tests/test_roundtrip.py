"""Posting carts then voiding the new sales restores the tables exactly."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import assert_same_rows
from tests.shop import cart_frame, shop
from tillsight.operators import changes as ch

line = st.tuples(st.integers(1, 10), st.integers(-1, 5), st.integers(0, 999))
carts = st.lists(st.lists(line, min_size=1, max_size=3), min_size=1, max_size=4)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(carts)
def test_post_then_void_restores_tables(spark, cart_specs):
    t = shop(spark)
    rows = []
    for c, spec in enumerate(cart_specs, start=1):
        for n, (product, qty, cents) in enumerate(spec, start=1):
            rows.append((c, n, 2, f"2024-04-28 1{c}:00:00", str(product), str(qty), f"{cents / 100:.2f}"))
    posted = ch.post_sales(t, cart_frame(spark, rows))
    after = t.replace(**{name: df.checkpoint() for name, df in posted.tables.items()})
    new_ids = posted.result.where("status = 'posted'").select("sale_id")
    requests = new_ids.selectExpr("sale_id AS void_id", "sale_id", "2L AS user_id",
                                  "TIMESTAMP_NTZ'2024-04-28 23:00:00' AS requested_at")
    voided = ch.void_sales(after, requests)
    for name in ("sale_headers", "sale_items", "inventory"):
        assert_same_rows(voided.tables[name].collect(), getattr(t, name).collect())
