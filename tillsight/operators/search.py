"""Search, browse, suggest, list and lookup over products, staff and sales.

Two matching modes exist. Server-side search uses ``LIKE``: the term may hold
``%`` and ``_`` wildcards, case is ignored. Browsing and type-ahead match the
term literally, ignoring case. Neither ignores accents, and a null field never
matches. Name orders ignore case, put null names first and end with the id.
Top-k searches plan as ``TakeOrderedAndProject``: each task keeps its own
best ``k`` rows and only those are merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.formats import export_datetime
from tillsight.functions.text import contains_text, form_trim, matches_pattern, name_key
from tillsight.operators.sales import sales_with_cashier
from tillsight.sources.tables import ShopTables

PRODUCT_COLUMNS = ["product_id", "name", "description", "price", "quantity"]
USER_COLUMNS = ["user_id", "username", "name", "role"]
SALE_LIST_COLUMNS = ["sale_id", "user_id", "sale_date", "total_amount", "cashier_name"]


def _by_name(id_col: str) -> list[Column]:
    return [name_key("name").asc_nulls_first(), F.col(id_col).asc()]


def _newest_first() -> list[Column]:
    return [F.col("sale_date").desc(), F.col("sale_id").asc()]


def search_sales(t: ShopTables, term: str = "el", day: dt.date | None = None, k: int = 50) -> DataFrame:
    """Sales whose cashier name, id text or timestamp text matches ``term``.

    An empty term matches all; ``day`` keeps one calendar day; newest ``k``.
    """
    headers = t.sales_in_days(day, day) if day is not None else None
    sales = sales_with_cashier(t, sort=False, headers=headers)
    if term:
        sales = sales.where(
            matches_pattern("cashier_name", term)
            | matches_pattern(F.col("sale_id").cast("string"), term)
            | matches_pattern(export_datetime("sale_date"), term)
        )
    return sales.orderBy(*_newest_first()).limit(k).select(*SALE_LIST_COLUMNS)


SEARCH_SALES_SQL = r"""
SELECT h.sale_id, h.user_id, h.sale_date, h.total_amount, s.name AS cashier_name
FROM sale_headers h JOIN staff s ON s.user_id = h.user_id
WHERE s.name ILIKE '%el%' ESCAPE '\' OR CAST(h.sale_id AS VARCHAR) ILIKE '%el%' ESCAPE '\'
   OR strftime(h.sale_date, '%Y-%m-%d %H:%M:%S') ILIKE '%el%' ESCAPE '\'
ORDER BY h.sale_date DESC, h.sale_id LIMIT 50
"""


def search_sellable_products(t: ShopTables, term: str = "sour", k: int = 10) -> DataFrame:
    """In-stock products whose name matches ``term``; first ``k`` by name."""
    return (
        t.inventory.where((F.col("quantity") > 0) & matches_pattern("name", term))
        .orderBy(*_by_name("product_id"))
        .limit(k)
        .select("product_id", "name", "price", "quantity")
    )


SEARCH_SELLABLE_PRODUCTS_SQL = r"""
SELECT product_id, name, price, quantity FROM inventory
WHERE quantity > 0 AND name ILIKE '%sour%' ESCAPE '\'
ORDER BY lower(name) NULLS FIRST, product_id LIMIT 10
"""


def search_products(t: ShopTables, term: str = "fizz", k: int = 20) -> DataFrame:
    """Products whose name or description matches ``term``, any stock level."""
    return (
        t.inventory.where(matches_pattern("name", term) | matches_pattern("description", term))
        .orderBy(*_by_name("product_id"))
        .limit(k)
        .select(*PRODUCT_COLUMNS)
    )


SEARCH_PRODUCTS_SQL = r"""
SELECT product_id, name, description, price, quantity FROM inventory
WHERE name ILIKE '%fizz%' ESCAPE '\' OR description ILIKE '%fizz%' ESCAPE '\'
ORDER BY lower(name) NULLS FIRST, product_id LIMIT 20
"""


def search_users(t: ShopTables, term: str = "ka", k: int = 20) -> DataFrame:
    """Staff whose username or name matches ``term``; first ``k`` by name."""
    return (
        t.staff.where(matches_pattern("username", term) | matches_pattern("name", term))
        .orderBy(*_by_name("user_id"))
        .limit(k)
        .select(*USER_COLUMNS)
    )


SEARCH_USERS_SQL = r"""
SELECT user_id, username, name, role FROM staff
WHERE username ILIKE '%ka%' ESCAPE '\' OR name ILIKE '%ka%' ESCAPE '\'
ORDER BY lower(name) NULLS FIRST, user_id LIMIT 20
"""

SALE_SORTS = {
    "date_desc": lambda: _newest_first(),
    "date_asc": lambda: [F.col("sale_date").asc(), F.col("sale_id").asc()],
    "amount_high": lambda: [F.col("total_amount").desc(), F.col("sale_id").asc()],
    "amount_low": lambda: [F.col("total_amount").asc(), F.col("sale_id").asc()],
    "cashier": lambda: [name_key("cashier_name").asc_nulls_first(), F.col("sale_id").asc()],
    "sale_id": lambda: [F.col("sale_id").asc()],
}


def browse_sales(
    t: ShopTables,
    term: str = "sa",
    day: dt.date | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    min_amount: float = 0,
    max_amount: float | None = None,
    cashier: str | None = None,
    sort: str = "date_desc",
) -> DataFrame:
    """The sales list under the list page's filters and a chosen sort; no limit."""
    first, last = (day, day) if day is not None else (start, end)
    sales = sales_with_cashier(t, sort=False, headers=t.sales_in_days(first, last))
    if len(term) >= 2:
        sales = sales.where(
            F.col("sale_id").cast("string").contains(term)
            | export_datetime("sale_date").contains(term)
            | contains_text("cashier_name", term)
        )
    sales = sales.where(F.col("total_amount") >= F.lit(min_amount).cast("decimal(12,2)"))
    if max_amount is not None:
        sales = sales.where(F.col("total_amount") <= F.lit(max_amount).cast("decimal(12,2)"))
    if cashier is not None:
        sales = sales.where(F.col("cashier_name") == F.lit(cashier))
    return sales.orderBy(*SALE_SORTS[sort]()).select(*SALE_LIST_COLUMNS)


BROWSE_SALES_SQL = """
SELECT h.sale_id, h.user_id, h.sale_date, h.total_amount, s.name AS cashier_name
FROM sale_headers h JOIN staff s ON s.user_id = h.user_id
WHERE (contains(CAST(h.sale_id AS VARCHAR), 'sa') OR contains(strftime(h.sale_date, '%Y-%m-%d %H:%M:%S'), 'sa')
       OR contains(lower(s.name), 'sa'))
  AND h.total_amount >= 0
ORDER BY h.sale_date DESC, h.sale_id
"""


def sales_in_period(t: ShopTables, as_of: dt.date, period: str = "week") -> DataFrame:
    """Sales of day ``as_of``, its Sunday-to-Saturday week, or its month."""
    if period == "today":
        first = last = as_of
    elif period == "week":
        first = as_of - dt.timedelta(days=(as_of.weekday() + 1) % 7)
        last = first + dt.timedelta(days=6)
    elif period == "month":
        first = as_of.replace(day=1)
        nxt = (first + dt.timedelta(days=32)).replace(day=1)
        last = nxt - dt.timedelta(days=1)
    else:
        raise ValueError(f"unknown period {period!r}")
    return (
        sales_with_cashier(t, sort=False, headers=t.sales_in_days(first, last))
        .orderBy(*_newest_first())
        .select(*SALE_LIST_COLUMNS)
    )


SALES_IN_PERIOD_SQL = """
SELECT h.sale_id, h.user_id, h.sale_date, h.total_amount, s.name AS cashier_name
FROM sale_headers h JOIN staff s ON s.user_id = h.user_id
WHERE h.sale_date >= TIMESTAMP '2024-06-30' AND h.sale_date < TIMESTAMP '2024-07-07'
ORDER BY h.sale_date DESC, h.sale_id
"""


def sales_by_value(t: ShopTables, band: str = "high") -> DataFrame:
    """High-value baskets (>= 50.00) or low-value ones (0.00 to 10.00 inclusive)."""
    amount = F.col("total_amount")
    if band == "high":
        cond = amount >= F.lit(50).cast("decimal(10,2)")
    elif band == "low":
        cond = (amount >= F.lit(0).cast("decimal(10,2)")) & (amount <= F.lit(10).cast("decimal(10,2)"))
    else:
        raise ValueError(f"unknown band {band!r}")
    return sales_with_cashier(t, sort=False).where(cond).orderBy(*_newest_first()).select(*SALE_LIST_COLUMNS)


SALES_BY_VALUE_SQL = """
SELECT h.sale_id, h.user_id, h.sale_date, h.total_amount, s.name AS cashier_name
FROM sale_headers h JOIN staff s ON s.user_id = h.user_id
WHERE h.total_amount >= 50 ORDER BY h.sale_date DESC, h.sale_id
"""


def filter_stock_level(df: DataFrame, level: str = "low_stock") -> DataFrame:
    """Rows at a stock level as the product list filters them.

    in_stock > 0; low_stock 1 to 9; out_of_stock = 0; well_stocked >= 10.
    Negative stock matches no level.
    """
    q = F.col("quantity")
    conditions = {
        "in_stock": q > 0,
        "low_stock": (q >= 1) & (q <= 9),
        "out_of_stock": q == 0,
        "well_stocked": q >= 10,
    }
    if level not in conditions:
        raise ValueError(f"unknown stock level {level!r}")
    return df.where(conditions[level])


def stock_level_products(t: ShopTables, level: str = "low_stock") -> DataFrame:
    """Products at a stock level, by name."""
    return filter_stock_level(t.inventory, level).orderBy(*_by_name("product_id")).select(*PRODUCT_COLUMNS)


FILTER_STOCK_LEVEL_SQL = """
SELECT product_id, name, description, price, quantity FROM inventory
WHERE quantity BETWEEN 1 AND 9 ORDER BY lower(name) NULLS FIRST, product_id
"""

PRODUCT_SORTS = {
    "name": lambda: _by_name("product_id"),
    "name_desc": lambda: [name_key("name").desc_nulls_last(), F.col("product_id").asc()],
    "price_low": lambda: [F.col("price").asc(), F.col("product_id").asc()],
    "price_high": lambda: [F.col("price").desc(), F.col("product_id").asc()],
    "quantity_low": lambda: [F.col("quantity").asc(), F.col("product_id").asc()],
    "quantity_high": lambda: [F.col("quantity").desc(), F.col("product_id").asc()],
}


def browse_products(
    t: ShopTables,
    term: str = "ch",
    min_price: float = 0,
    max_price: float | None = None,
    level: str | None = None,
    sort: str = "name",
) -> DataFrame:
    """The product list under a literal term, price range and stock level."""
    products = t.inventory
    if len(term) >= 2:
        products = products.where(contains_text("name", term) | contains_text("description", term))
    products = products.where(F.col("price") >= F.lit(min_price).cast("decimal(12,2)"))
    if max_price is not None:
        products = products.where(F.col("price") <= F.lit(max_price).cast("decimal(12,2)"))
    if level is not None:
        products = filter_stock_level(products, level)
    return products.orderBy(*PRODUCT_SORTS[sort]()).select(*PRODUCT_COLUMNS)


BROWSE_PRODUCTS_SQL = """
SELECT product_id, name, description, price, quantity FROM inventory
WHERE (contains(lower(name), 'ch') OR contains(lower(description), 'ch')) AND price >= 0
ORDER BY lower(name) NULLS FIRST, product_id
"""

USER_SORTS = {
    "name": lambda: _by_name("user_id"),
    "name_desc": lambda: [name_key("name").desc_nulls_last(), F.col("user_id").asc()],
    "username": lambda: [name_key("username").asc_nulls_first(), F.col("user_id").asc()],
    "username_desc": lambda: [name_key("username").desc_nulls_last(), F.col("user_id").asc()],
    "role": lambda: [F.col("role").asc_nulls_first(), F.col("user_id").asc()],
}


def browse_users(
    t: ShopTables,
    term: str = "ri",
    fields: tuple[str, ...] = ("username", "name"),
    role: str | None = None,
    sort: str = "name",
) -> DataFrame:
    """The staff list under a term on chosen fields, a role and a sort."""
    users = t.staff
    if len(term) >= 2:
        cond = F.lit(False)
        for field in fields:
            cond = cond | contains_text(field, term)
        users = users.where(cond)
    if role is not None:
        users = users.where(F.col("role") == F.lit(role))
    return users.orderBy(*USER_SORTS[sort]()).select(*USER_COLUMNS)


BROWSE_USERS_SQL = """
SELECT user_id, username, name, role FROM staff
WHERE contains(lower(username), 'ri') OR contains(lower(name), 'ri')
ORDER BY lower(name) NULLS FIRST, user_id
"""


def sellable_products(t: ShopTables) -> DataFrame:
    """Every product with positive stock, by name."""
    return t.inventory.where(F.col("quantity") > 0).orderBy(*_by_name("product_id")).select(*PRODUCT_COLUMNS)


SELLABLE_PRODUCTS_SQL = """
SELECT product_id, name, description, price, quantity FROM inventory
WHERE quantity > 0 ORDER BY lower(name) NULLS FIRST, product_id
"""


def suggest(df: DataFrame, term: str, fields: tuple[str, ...], id_col: str, columns: list[str], k: int = 10) -> DataFrame:
    """First ``k`` rows by name whose fields contain ``term``; none under 2 characters."""
    if len(term) < 2:
        return df.where(F.lit(False)).select(*columns)
    cond = F.lit(False)
    for field in fields:
        cond = cond | contains_text(field, term)
    return df.where(cond).orderBy(*_by_name(id_col)).limit(k).select(*columns)


def suggest_products(t: ShopTables, term: str = "ca", k: int = 10) -> DataFrame:
    """Type-ahead over product names."""
    return suggest(t.inventory, term, ("name",), "product_id", ["product_id", "name"], k)


SUGGEST_PRODUCTS_SQL = """
SELECT product_id, name FROM inventory WHERE contains(lower(name), 'ca')
ORDER BY lower(name) NULLS FIRST, product_id LIMIT 10
"""


def suggest_users(t: ShopTables, term: str = "lo", k: int = 10) -> DataFrame:
    """Type-ahead over usernames and names."""
    return suggest(t.staff, term, ("username", "name"), "user_id", ["user_id", "username", "name"], k)


SUGGEST_USERS_SQL = """
SELECT user_id, username, name FROM staff WHERE contains(lower(username), 'lo') OR contains(lower(name), 'lo')
ORDER BY lower(name) NULLS FIRST, user_id LIMIT 10
"""


def list_products_by_name(t: ShopTables) -> DataFrame:
    """Catalogue as (id, name) by name, for pickers."""
    return t.inventory.select("product_id", "name").orderBy(*_by_name("product_id"))


LIST_PRODUCTS_BY_NAME_SQL = """
SELECT product_id, name FROM inventory ORDER BY lower(name) NULLS FIRST, product_id
"""


def list_users_by_name(t: ShopTables) -> DataFrame:
    """Staff as (id, name) by name, for pickers."""
    return t.staff.select("user_id", "name").orderBy(*_by_name("user_id"))


LIST_USERS_BY_NAME_SQL = """
SELECT user_id, name FROM staff ORDER BY lower(name) NULLS FIRST, user_id
"""


def lookup(df: DataFrame, key: str, values: list | DataFrame) -> DataFrame:
    """Rows whose ``key`` is among ``values`` (a list or a one-column DataFrame).

    A key table is applied as a semi-join, so a repeated key gives one row.
    """
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias(key))
        return df.join(keys, key, "left_semi")
    return df.where(F.col(key).isin(list(values)))


def lookup_products(t: ShopTables, ids: list[int] | DataFrame | None = None, changes: DataFrame | None = None) -> DataFrame:
    """Whole product rows for a set of ids (default: those named in ``changes``)."""
    if ids is None:
        ids = changes.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return lookup(t.inventory, "product_id", ids).select(*PRODUCT_COLUMNS)


LOOKUP_PRODUCTS_SQL = """
SELECT product_id, name, description, price, quantity FROM inventory
WHERE product_id IN (SELECT product_id FROM product_changes WHERE product_id IS NOT NULL)
"""


def lookup_users(
    t: ShopTables,
    ids: list[int] | DataFrame | None = None,
    usernames: list[str] | DataFrame | None = None,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Staff rows whose id is in ``ids`` or whose username is in ``usernames`` (ignoring case)."""
    if ids is None:
        ids = changes.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    if usernames is None:
        usernames = (
            changes.select(F.lower(form_trim("username")).alias("username_key"))
            .where(F.col("username_key").isNotNull())
            .distinct()
        )
    elif not isinstance(usernames, DataFrame):
        spark = t.staff.sparkSession
        usernames = spark.createDataFrame([(u,) for u in usernames], "u string").select(
            F.lower("u").alias("username_key")
        )
    else:
        usernames = usernames.select(F.lower(F.col(usernames.columns[0])).alias("username_key"))
    staff = t.staff.select(*USER_COLUMNS)
    by_id = lookup(staff, "user_id", ids)
    by_name = staff.withColumn("username_key", F.lower("username")).join(usernames, "username_key", "left_semi").drop(
        "username_key"
    )
    return by_id.unionByName(by_name).distinct()


LOOKUP_USERS_SQL = r"""
SELECT user_id, username, name, role FROM staff
WHERE user_id IN (SELECT user_id FROM user_changes WHERE user_id IS NOT NULL)
   OR lower(username) IN (SELECT lower(trim(username, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)))
                          FROM user_changes WHERE username IS NOT NULL)
"""
