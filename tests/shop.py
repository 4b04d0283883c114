"""A small hand-made shop: ten products, five staff and eight sales.

It covers what larger generated tables lack: unsold products, zero and
negative stock, a null description, quotes and commas in names, accents, a
lower-case name start, two staff with the same name and times of day at the
edges of trailing windows. The business date is 2024-04-28, a Sunday.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillsight import schema as S
from tillsight.sources.tables import ShopTables

AS_OF = dt.date(2024, 4, 28)

# All names, products and sales below are made up for the tests.
STAFF = [
    (1, "admin", "Store Admin", "Admin"),
    (2, "ana", "Ana Cruz", "Cashier"),
    (3, "ben", "ben O'Neil", "Cashier"),
    (4, "acruz", "Ana Cruz", "Cashier"),
    (5, "zoe", "Zoë Park", "Cashier"),
]

INVENTORY = [
    (1, "Chocolate Bar", "milk", "2.50", 100),
    (2, "Gummy Bears", "fruit", "1.75", 150),
    (3, "Lollipop", "round", "0.75", 200),
    (4, "Caramel Candy", "soft", "1.25", 80),
    (5, "Mint Candy", "fresh", "0.50", 120),
    (6, 'Sour "Zing", Mix', None, "3.00", 0),
    (7, "Éclair", "100% cocoa", "4.00", 9),
    (8, "toffee", "old line", "1.00", 10),
    (9, "Lollipop", "same name", "0.80", 0),
    (10, "Fudge", "oversold", "5.00", -2),
]

SALES = [
    (1, 1, "2024-01-28 23:59:59", "3.00"),
    (2, 2, "2024-01-29 00:00:00", "8.00"),
    (3, 2, "2024-03-28 23:59:59", "3.50"),
    (4, 3, "2024-03-29 00:00:00", "30.00"),
    (5, 2, "2024-04-21 00:00:00", "10.00"),
    (6, 4, "2024-04-27 09:30:00", "50.00"),
    (7, 3, "2024-04-27 23:59:59", "4.50"),
    (8, 2, "2024-04-28 12:00:00", "8.00"),
]

ITEMS = [
    (1, 1, 8, 3, "3.00"),
    (2, 2, 1, 4, "8.00"),
    (3, 3, 2, 2, "3.50"),
    (4, 4, 7, 6, "24.00"),
    (5, 4, 6, 2, "6.00"),
    (6, 5, 1, 4, "10.00"),
    (7, 6, 10, 7, "35.00"),
    (8, 6, 1, 6, "15.00"),
    (9, 7, 3, 2, "1.50"),
    (10, 7, 3, 4, "3.00"),
    (11, 8, 7, 2, "8.00"),
]


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def shop(spark) -> ShopTables:
    return ShopTables.of(
        staff=spark.createDataFrame(STAFF, S.STAFF),
        inventory=spark.createDataFrame([(a, b, c, Decimal(d), e) for a, b, c, d, e in INVENTORY], S.INVENTORY),
        sale_headers=spark.createDataFrame([(a, b, ts(c), Decimal(d)) for a, b, c, d in SALES], S.SALE_HEADERS),
        sale_items=spark.createDataFrame([(a, b, c, d, Decimal(e)) for a, b, c, d, e in ITEMS], S.SALE_ITEMS),
    )


def cart_frame(spark, rows):
    """Cart lines as typed into the till form: (cart, line, user, time, product, quantity, subtotal)."""
    return spark.createDataFrame([(a, b, c, ts(d), e, f, g) for a, b, c, d, e, f, g in rows], S.CART_LINES)
