"""Every selectable sort order of the three list pages against a Python sort."""

from __future__ import annotations

import pytest

from tests.shop import shop
from tillsight.operators import search


def _low(s):
    return (s is not None, (s or "").lower())


SALE_KEYS = {
    "date_desc": lambda r: (-r.sale_date.timestamp(), r.sale_id),
    "date_asc": lambda r: (r.sale_date.timestamp(), r.sale_id),
    "amount_high": lambda r: (-r.total_amount, r.sale_id),
    "amount_low": lambda r: (r.total_amount, r.sale_id),
    "cashier": lambda r: (_low(r.cashier_name), r.sale_id),
    "sale_id": lambda r: (r.sale_id,),
}

PRODUCT_KEYS = {
    "name": lambda r: (_low(r.name), r.product_id),
    "price_low": lambda r: (r.price, r.product_id),
    "price_high": lambda r: (-r.price, r.product_id),
    "quantity_low": lambda r: (r.quantity, r.product_id),
    "quantity_high": lambda r: (-r.quantity, r.product_id),
}

USER_KEYS = {
    "name": lambda r: (_low(r.name), r.user_id),
    "username": lambda r: (_low(r.username), r.user_id),
    "role": lambda r: (r.role, r.user_id),
}


@pytest.fixture(scope="module")
def t(spark):
    return shop(spark)


@pytest.mark.parametrize("sort", sorted(SALE_KEYS))
def test_sale_sorts(t, sort):
    rows = search.browse_sales(t, "", sort=sort).collect()
    assert [r.sale_id for r in rows] == [r.sale_id for r in sorted(rows, key=SALE_KEYS[sort])]
    assert len(rows) == 8


@pytest.mark.parametrize("sort", sorted(PRODUCT_KEYS) + ["name_desc"])
def test_product_sorts(t, sort):
    rows = search.browse_products(t, "", sort=sort).collect()
    if sort == "name_desc":
        want = sorted(rows, key=lambda r: r.product_id)
        want = sorted(want, key=lambda r: _low(r.name), reverse=True)
    else:
        want = sorted(rows, key=PRODUCT_KEYS[sort])
    assert [r.product_id for r in rows] == [r.product_id for r in want]


@pytest.mark.parametrize("sort", sorted(USER_KEYS) + ["name_desc", "username_desc"])
def test_user_sorts(t, sort):
    rows = search.browse_users(t, "", sort=sort).collect()
    if sort.endswith("_desc"):
        field = sort[: -len("_desc")]
        want = sorted(sorted(rows, key=lambda r: r.user_id), key=lambda r: _low(getattr(r, field)), reverse=True)
    else:
        want = sorted(rows, key=USER_KEYS[sort])
    assert [r.user_id for r in rows] == [r.user_id for r in want]


def test_filters_combine(t):
    import datetime as dt

    rows = search.browse_sales(t, "2024-04", start=dt.date(2024, 4, 21), end=dt.date(2024, 4, 27),
                               min_amount=5, max_amount=50).collect()
    assert [r.sale_id for r in rows] == [6, 5]
    assert [r.sale_id for r in search.browse_sales(t, "", day=dt.date(2024, 4, 27), start=dt.date(2020, 1, 1)).collect()] == [7, 6]
    assert [r.product_id for r in search.browse_products(t, "", min_price=1, max_price=2, level="in_stock").collect()] == [4, 2, 8]
    assert [r.user_id for r in search.browse_users(t, "cruz", fields=("name",), role="Cashier").collect()] == [2, 4]
    assert search.browse_users(t, "cruz", fields=("username",)).count() == 1
