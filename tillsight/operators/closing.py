"""The end of a business day: all waiting changes applied to the shop tables in one run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight import schema as S
from tillsight.operators import changes as ch
from tillsight.sources.tables import ShopTables

#: What a status means for those who sent the request; other statuses took effect.
REASONS = {
    "void_sales": {"unknown": "no such sale"},
    "apply_catalogue_changes": {"unknown": "no such product", "refused": "the product has sales"},
    "add_users": {"refused_blank": "a field is blank", "refused_taken": "the username is taken"},
    "update_users": {"unknown": "no such account"},
    "delete_users": {"unknown": "no such account", "refused": "the account has sales"},
}
PROBLEMS = "step string, key bigint, reason string"


def _problems(step: str, change: ch.ChangeResult) -> DataFrame:
    if change.refusals is not None:
        return change.refusals.select(F.lit(step).alias("step"), "key", "reason")
    reasons = REASONS[step]
    key = next(c for c in ("seq", "sale_id", "user_id") if c in change.result.columns)
    reason = F.coalesce(*[F.when(F.col("status") == status, F.lit(text)) for status, text in reasons.items()])
    return change.result.where(F.col("status").isin(*reasons)).select(F.lit(step).alias("step"), F.col(key).alias("key"), reason.alias("reason"))


def close_day(
    t: ShopTables, voids: DataFrame, carts: DataFrame, product_changes: DataFrame, user_changes: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[ShopTables, DataFrame]:
    """The tables after voids, carts, catalogue edits and staff edits, in this order, and what had no effect.

    Each step works on the tables that the one before it left: a void never hits a sale posted in the same run, a stock
    edit overrides the day's sales, and a product or account with a new sale can't be deleted. The
    second result names each request without effect: ``step, key`` (its cart, sale, account or line of the batch) and ``reason``.

    ``materialize`` (such as a checkpoint) is applied to ids, statuses and the two small tables; sale
    headers and lines pass through all steps in one plan and are written once, by the caller.
    """
    steps: list[tuple[str, Callable[[ShopTables], ch.ChangeResult]]] = [
        ("void_sales", lambda now: ch.void_sales(now, voids, materialize)),
        ("post_sales", lambda now: ch.post_sales(now, carts, materialize)),
        ("apply_catalogue_changes", lambda now: ch.apply_catalogue_changes(now, product_changes, materialize)),
        ("add_users", lambda now: ch.add_users(now, user_changes, materialize)),
        ("update_users", lambda now: ch.update_users(now, user_changes)),
        ("delete_users", lambda now: ch.delete_users(now, user_changes)),
    ]
    problems = t.staff.sparkSession.createDataFrame([], PROBLEMS)
    for step, change in steps:
        done = change(t)
        problems = problems.unionByName(materialize(_problems(step, done)))
        small = {name: materialize(df) for name, df in done.tables.items() if name in ("staff", "inventory")}
        t = t.replace(**(done.tables | small))
    return t, problems


def balance(t: ShopTables, when: str) -> DataFrame:
    """``table_name`` with the rows and the summed money of each shop table, as ``rows_<when>`` and ``amount_<when>``."""
    amounts = {"inventory": F.col("price") * F.col("quantity"), "sale_headers": F.col("total_amount"), "sale_items": F.col("subtotal")}
    parts = None
    for name in S.SHOP_TABLES:
        money = F.coalesce(F.sum(amounts[name]), F.lit(0)) if name in amounts else F.lit(None)
        part = t.table(name).agg(F.count(F.lit(1)).alias(f"rows_{when}"), money.cast("decimal(38,2)").alias(f"amount_{when}"))
        part = part.select(F.lit(name).alias("table_name"), *part.columns)
        parts = part if parts is None else parts.unionByName(part)
    return parts
