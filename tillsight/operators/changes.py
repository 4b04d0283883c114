"""Batch table changes: posting and voiding sales, catalogue and staff edits.

Plain Parquet tables have no UPDATE or DELETE, so every change is a set of
joins and unions that returns new table snapshots plus one status row per
request. Callers write the snapshots to a new location, never over a table
being read. New ids continue after the largest existing id in a stated order
and are assigned with :func:`tillsight.functions.ids.assign_dense_ids`, which
never funnels the batch through one task. Per-key "last edit wins" uses
``max_by`` over the sequence number, a plain aggregate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.ids import assign_dense_ids, next_id_base
from tillsight.functions.numbers import form_int, form_long, form_money, form_whole, must_fit
from tillsight.functions.sizes import sent_if_few
from tillsight.functions.text import form_trim, normalise_role
from tillsight import schema as S
from tillsight.schema import MONEY, MONEY_SUM
from tillsight.sources.tables import ShopTables, conform

INVENTORY_COLUMNS = ["product_id", "name", "description", "price", "quantity"]
STAFF_COLUMNS = ["user_id", "username", "name", "role"]


@dataclass
class ChangeResult:
    """Status rows of a batch and the table snapshots after it.

    ``refusals`` says why requests had no effect (``key, reason``), where the status alone does not.

    Snapshots are projected onto their declared schemas (a join moves its
    key column first, so the order is restored here).
    """

    result: DataFrame
    tables: dict[str, DataFrame]
    refusals: DataFrame | None = None

    def __post_init__(self):
        self.tables = {name: conform(df, S.SHOP_TABLES[name], name) for name, df in self.tables.items()}


# Cart lines ---------------------------------------------------------------


def parse_cart_lines(cart_lines: DataFrame) -> DataFrame:
    """Typed cart lines, each (cart, line) once; every line kept.

    A number that its column can't hold is null.
    """
    return cart_lines.dropDuplicates(["cart_id", "line_no"]).select(
        "cart_id",
        "line_no",
        "user_id",
        "sale_date",
        form_long("product_id").alias("product_id"),
        form_int("quantity").alias("quantity"),
        form_money("subtotal").alias("subtotal"),
    )


def _valid():
    return F.coalesce((F.col("product_id") > 0) & (F.col("quantity") > 0), F.lit(False))


def _too_large():
    """A number does not fit its column, in a line that isn't invalid anyway."""
    invalid = F.coalesce((F.col("product_id") <= 0) | (F.col("quantity") <= 0), F.lit(False))
    return ~invalid & (F.col("product_id").isNull() | F.col("quantity").isNull() | F.col("subtotal").isNull())


def validate_cart_lines(cart_lines: DataFrame) -> DataFrame:
    """Lines with a positive product id and quantity; the product is not checked.

    A number that its column can't hold stops the job with an error that names the line.
    """
    lines = parse_cart_lines(cart_lines)
    row = F.concat_ws("/", "cart_id", "line_no")
    checked = {c: must_fit(F.col(c), row, c) for c in ("product_id", "quantity", "subtotal")}
    return lines.withColumns(checked).where(_valid())


def price_carts(t: ShopTables, cart_lines: DataFrame) -> DataFrame:
    """Price lines as the till screen does.

    Quantity under 1 becomes 1, then is capped at the product's stock per
    line; subtotal is today's price times that quantity; cart_total sums the
    cart's kept lines. Lines of unknown products are left out.
    """
    lines = cart_lines.dropDuplicates(["cart_id", "line_no"]).select(
        "cart_id",
        "line_no",
        form_long("product_id").alias("product_id"),
        must_fit(form_whole("quantity"), F.concat_ws("/", "cart_id", "line_no"), "quantity").alias("typed"),
    )
    stock = t.inventory.select("product_id", F.col("price").alias("unit_price"), F.col("quantity").alias("stock"))
    priced = lines.join(stock, "product_id").select(
        "cart_id",
        "line_no",
        "product_id",
        F.least(F.greatest(F.col("typed"), F.lit(1)), F.col("stock")).cast("int").alias("quantity"),
        "unit_price",
    )
    priced = priced.withColumn("subtotal", (F.col("unit_price") * F.col("quantity")).cast(MONEY_SUM))
    totals = priced.groupBy("cart_id").agg(F.sum("subtotal").cast(MONEY_SUM).alias("cart_total"))
    return priced.join(totals, "cart_id").select(
        "cart_id", "line_no", "product_id", "quantity", "unit_price", "subtotal", "cart_total"
    )


def apply_stock_deltas(inventory: DataFrame, deltas: DataFrame) -> DataFrame:
    """``product_id, old_quantity, net_units, new_quantity`` for every product.

    ``deltas`` holds ``product_id, units`` (sold units positive, returned
    units negative). They are summed per product before the join, so the
    catalogue meets one row per product. No floor at zero.
    """
    net = deltas.groupBy("product_id").agg(F.sum("units").cast("bigint").alias("net_units"))
    return (
        inventory.select("product_id", F.col("quantity").alias("old_quantity"))
        .join(net, "product_id", "left")
        .select(
            "product_id",
            "old_quantity",
            F.coalesce(F.col("net_units"), F.lit(0)).cast("bigint").alias("net_units"),
        )
        .withColumn("new_quantity", (F.col("old_quantity") - F.col("net_units")).cast("bigint"))
    )


def movement_deltas(movements: DataFrame) -> DataFrame:
    """Stock deltas of a movement feed, each movement id once."""
    return movements.dropDuplicates(["movement_id"]).select("product_id", F.col("quantity").alias("units"))


def restock(inventory: DataFrame, deltas: DataFrame) -> DataFrame:
    """Inventory with ``quantity`` lowered by the summed ``units`` of ``deltas``."""
    applied = apply_stock_deltas(inventory, deltas).select("product_id", "new_quantity")
    return inventory.join(applied, "product_id").select(
        "product_id", "name", "description", "price", F.col("new_quantity").cast("int").alias("quantity")
    )


def post_sales(
    t: ShopTables, cart_lines: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> ChangeResult:
    """Post carts as sales.

    A cart without a valid line is ``empty``; a cart whose cashier is not in
    staff, with a valid line naming an unknown product, or with a number or a
    total that its column can't hold, is ``rejected`` whole; other carts are ``posted``: one header (total = sum of the valid
    submitted subtotals), one item per valid line, and stock lowered by the
    units without a floor. Sale ids follow the largest sale id in
    (sale_date, cart_id) order, item ids the largest item id in
    (sale_id, line_no) order.

    ``materialize`` (for example ``DataFrame.checkpoint``) is applied to the
    numbered sales and items, which every output reuses, so their ids are
    computed once.
    """
    keep = materialize or (lambda df: df)
    lines = parse_cart_lines(cart_lines)
    known = t.inventory.select("product_id", F.lit(True).alias("_known"))
    flagged = lines.withColumn("_valid", _valid()).join(known, "product_id", "left")
    carts = flagged.groupBy("cart_id").agg(
        F.min_by("user_id", "line_no").alias("user_id"),
        F.min_by("sale_date", "line_no").alias("sale_date"),
        F.count_if("_valid").cast("int").alias("line_count"),
        F.sum(F.when(F.col("_valid"), F.col("subtotal"))).alias("_total"),
        F.count_if(F.col("_valid") & F.col("_known").isNull()).alias("_unknown"),
        F.count_if(_too_large()).alias("_too_large"),
    )
    staff = t.staff.select("user_id", F.lit(True).alias("_cashier"))
    too_large = (F.col("_too_large") > 0) | F.col("_total").try_cast(MONEY).isNull() & (F.col("line_count") > 0)
    carts = carts.join(staff, "user_id", "left").withColumn(
        "status",
        F.when(too_large, F.lit("rejected"))
        .when(F.col("line_count") == 0, F.lit("empty"))
        .when(F.col("_cashier").isNull() | (F.col("_unknown") > 0), F.lit("rejected"))
        .otherwise(F.lit("posted")),
    )
    posted = carts.where(F.col("status") == "posted").select(
        "cart_id", "user_id", "sale_date", F.col("_total").cast(MONEY).alias("total_amount")
    )
    posted = keep(
        assign_dense_ids(posted, ["sale_date", "cart_id"], next_id_base(t.sale_headers, "sale_id"), "sale_id")
    )
    new_lines = flagged.where("_valid").select("cart_id", "line_no", "product_id", "quantity", "subtotal").join(
        posted.select("cart_id", "sale_id"), "cart_id"
    )
    new_items = keep(
        assign_dense_ids(new_lines, ["sale_id", "line_no"], next_id_base(t.sale_items, "sale_item_id"), "sale_item_id")
    )
    headers = t.sale_headers.unionByName(posted.select("sale_id", "user_id", "sale_date", "total_amount"))
    items = t.sale_items.unionByName(new_items.select("sale_item_id", "sale_id", "product_id", "quantity", "subtotal"))
    inventory = restock(t.inventory, new_items.select("product_id", F.col("quantity").alias("units")))
    result = carts.join(posted.select("cart_id", "sale_id", "total_amount"), "cart_id", "left").select(
        "cart_id", "status", "sale_id", "total_amount", "line_count"
    )
    reason = (
        F.when(F.col("status") == "empty", F.lit("no valid line"))
        .when(too_large, F.lit("a number is too large"))
        .when(F.col("_cashier").isNull(), F.lit("unknown cashier"))
        .otherwise(F.lit("unknown product"))
    )
    refusals = carts.where(F.col("status") != "posted").select(F.col("cart_id").alias("key"), reason.alias("reason"))
    return ChangeResult(result, {"sale_headers": headers, "sale_items": items, "inventory": inventory}, refusals)


def void_sales(
    t: ShopTables, requests: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> ChangeResult:
    """Void each distinct requested sale once: restore stock, drop lines and header.

    ``materialize`` is applied to the requested ids, to those found and to the lines to remove, which every output
    reuses. Headers and lines are only filtered by the ids, not shuffled, unless a batch voids millions of sales.
    """
    keep = materialize or (lambda df: df)
    ids = keep(requests.select("sale_id").where(F.col("sale_id").isNotNull()).distinct())
    found = keep(t.sale_headers.select("sale_id").join(sent_if_few(ids), "sale_id", "left_semi").distinct())
    asked = ids.join(found.withColumn("_known", F.lit(True)), "sale_id", "left")
    known = sent_if_few(found)
    lines = t.sale_items.join(known, "sale_id", "left_semi")
    stocked = keep(lines.join(t.inventory.select("product_id", F.lit(True).alias("_stocked")), "product_id", "left"))
    per_sale = stocked.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("lines_removed"),
        F.coalesce(F.sum(F.when(F.col("_stocked"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("units_restored"),
    )
    result = (
        asked.join(per_sale, "sale_id", "left")
        .select(
            "sale_id",
            F.when(F.col("_known"), F.lit("voided")).otherwise(F.lit("unknown")).alias("status"),
            F.coalesce(F.col("lines_removed"), F.lit(0)).cast("bigint").alias("lines_removed"),
            F.coalesce(F.col("units_restored"), F.lit(0)).cast("bigint").alias("units_restored"),
        )
    )
    headers = t.sale_headers.join(known, "sale_id", "left_anti")
    items = t.sale_items.join(known, "sale_id", "left_anti")
    inventory = restock(t.inventory, stocked.select("product_id", (-F.col("quantity")).alias("units")))
    return ChangeResult(result, {"sale_headers": headers, "sale_items": items, "inventory": inventory})


# Catalogue ----------------------------------------------------------------


def clean_product_fields(df: DataFrame) -> DataFrame:
    """Catalogue changes with text and numbers as they are stored."""
    return df.select(
        "seq",
        "product_id",
        F.coalesce(form_trim("name"), F.lit("")).alias("name"),
        F.coalesce(form_trim("description"), F.lit("")).alias("description"),
        must_fit(form_money("price"), F.col("seq"), "price").alias("price"),
        must_fit(form_int("quantity"), F.col("seq"), "quantity").alias("quantity"),
    )


def add_products(
    t: ShopTables, changes: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> ChangeResult:
    """Append cleaned ``add`` rows with ids continuing after the largest id, in seq order.

    ``materialize`` is applied to the numbered rows, which both outputs reuse.
    """
    keep = materialize or (lambda df: df)
    adds = clean_product_fields(changes.where(F.col("op") == "add").withColumn("product_id", F.lit(None).cast("bigint")))
    adds = keep(assign_dense_ids(adds.drop("product_id"), ["seq"], next_id_base(t.inventory, "product_id"), "product_id"))
    result = adds.select("seq", "product_id", "name", "description", "price", "quantity")
    inventory = t.inventory.unionByName(result.select(*INVENTORY_COLUMNS))
    return ChangeResult(result, {"inventory": inventory})


def _last_edit(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per ``key``, the row with the highest ``seq`` (a plain aggregate)."""
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("seq"))
    return df.groupBy(key).agg(F.max("seq").alias("seq"), winner.alias("_w")).select(
        key, "seq", *[F.col(f"_w.{c}").alias(c) for c in columns]
    )


def update_products(t: ShopTables, changes: DataFrame) -> ChangeResult:
    """Overwrite name, description, price and stock by id; the last edit wins; no upsert."""
    edits = clean_product_fields(changes.where((F.col("op") == "update") & F.col("product_id").isNotNull()))
    winners = _last_edit(edits, "product_id", ["name", "description", "price", "quantity"])
    known = t.inventory.select("product_id", F.lit(True).alias("_known"))
    status = winners.join(known, "product_id", "left")
    hit = F.col("_known").isNotNull()
    result = status.select(
        "product_id",
        "seq",
        F.when(hit, F.lit("updated")).otherwise(F.lit("unknown")).alias("status"),
        *[F.when(hit, F.col(c)).alias(c) for c in ["name", "description", "price", "quantity"]],
    )
    new = winners.select(
        "product_id", *[F.col(c).alias(f"_new_{c}") for c in ["name", "description", "price", "quantity"]],
        F.lit(True).alias("_edited"),
    )
    inventory = t.inventory.join(new, "product_id", "left").select(
        "product_id",
        *[
            F.when(F.col("_edited"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            for c in ["name", "description", "price", "quantity"]
        ],
    )
    return ChangeResult(result, {"inventory": inventory})


def delete_products(t: ShopTables, changes: DataFrame) -> ChangeResult:
    """Delete by id; refused when any line refers to the product."""
    ids = changes.where((F.col("op") == "delete") & F.col("product_id").isNotNull()).select("product_id").distinct()
    referenced = t.sale_items.select("product_id").join(sent_if_few(ids), "product_id", "left_semi").distinct().withColumn(
        "_ref", F.lit(True)
    )
    known = t.inventory.select("product_id", F.lit(True).alias("_known"))
    result = ids.join(referenced, "product_id", "left").join(known, "product_id", "left").select(
        "product_id",
        F.when(F.col("_ref"), F.lit("refused"))
        .when(F.col("_known"), F.lit("deleted"))
        .otherwise(F.lit("unknown"))
        .alias("status"),
    )
    deleted = result.where(F.col("status") == "deleted").select("product_id")
    inventory = t.inventory.join(deleted, "product_id", "left_anti")
    return ChangeResult(result, {"inventory": inventory})


def apply_catalogue_changes(
    t: ShopTables, changes: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> ChangeResult:
    """Apply additions, edits and deletions of one batch in seq order.

    Additions get new ids, so later rows of the batch cannot name them. A
    delete of a product that any line refers to is ``refused`` (as in
    :func:`delete_products`); otherwise the first delete of an existing
    product removes it. An edit before that delete is superseded, an edit
    after it (or of an id never in the catalogue) finds no product
    (``unknown``). One status row per change row. ``materialize`` is applied
    to the numbered additions and the per-row statuses, which the outputs
    reuse.
    """
    keep = materialize or (lambda df: df)
    added = add_products(t, changes, materialize)
    named = changes.where(F.col("op").isin("update", "delete"))
    ids = named.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    referenced = (
        t.sale_items.select("product_id")
        .join(sent_if_few(ids), "product_id", "left_semi")
        .distinct()
        .withColumn("_ref", F.lit(True))
    )
    known = t.inventory.select("product_id", F.lit(True).alias("_known"))
    flagged = named.join(referenced, "product_id", "left").join(known, "product_id", "left")
    first_delete = (
        flagged.where((F.col("op") == "delete") & F.col("_known") & F.col("_ref").isNull())
        .groupBy("product_id")
        .agg(F.min("seq").alias("_deleted_at"))
    )
    flagged = flagged.join(first_delete, "product_id", "left")
    alive = F.coalesce(F.col("_known"), F.lit(False)) & (
        F.col("_deleted_at").isNull() | (F.col("seq") < F.col("_deleted_at"))
    )
    deleting = F.col("op") == "delete"
    status = (
        F.when(deleting & F.col("_ref"), F.lit("refused"))
        .when(deleting & (F.col("seq") == F.col("_deleted_at")), F.lit("deleted"))
        .when(deleting, F.lit("unknown"))
        .when(alive, F.lit("updated"))
        .otherwise(F.lit("unknown"))
    )
    named_status = keep(flagged.select("seq", "op", "product_id", status.alias("status")))
    first_delete = named_status.where(F.col("status") == "deleted").select("product_id")
    result = added.result.select("seq", F.lit("add").alias("op"), "product_id", F.lit("added").alias("status")).unionByName(
        named_status
    )
    effective_edits = changes.join(
        named_status.where(F.col("status") == "updated").select("seq"), "seq", "left_semi"
    )
    updated = update_products(t, effective_edits).tables["inventory"]
    survivors = updated.join(first_delete.select("product_id"), "product_id", "left_anti")
    inventory = survivors.unionByName(added.result.select(*INVENTORY_COLUMNS))
    return ChangeResult(result, {"inventory": inventory})


# Staff --------------------------------------------------------------------


def _blank(c) -> object:
    return c.isNull() | (c == "") | (c == "0")


def add_users(
    t: ShopTables, changes: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> ChangeResult:
    """Append accounts; refuse blank fields and usernames already taken (ignoring case).

    Within the batch the earliest acceptable row for a username wins. The
    first accepted seq per username is an aggregate, so one popular name
    never gathers its rows in a single task.
    """
    adds = changes.where(F.col("op") == "add").select(
        "seq",
        form_trim("username").alias("username"),
        form_trim("name").alias("name"),
        normalise_role("role").alias("role"),
    )
    adds = adds.withColumn("_blank", _blank(F.col("username")) | _blank(F.col("name"))).withColumn(
        "_key", F.lower("username")
    )
    taken = t.staff.select(F.lower("username").alias("_key")).distinct().withColumn("_taken", F.lit(True))
    adds = adds.join(taken, "_key", "left")
    candidates = adds.where(~F.col("_blank") & F.col("_taken").isNull())
    first = candidates.groupBy("_key").agg(F.min("seq").alias("_first"))
    adds = adds.join(first, "_key", "left")
    status = (
        F.when(F.col("_blank"), F.lit("refused_blank"))
        .when(F.col("_taken") | (F.col("seq") != F.col("_first")), F.lit("refused_taken"))
        .otherwise(F.lit("added"))
    )
    adds = adds.withColumn("status", status)
    keep = materialize or (lambda df: df)
    accepted = keep(assign_dense_ids(
        adds.where(F.col("status") == "added").select("seq", "username", "name", "role"),
        ["seq"],
        next_id_base(t.staff, "user_id"),
        "user_id",
    ))
    result = adds.join(accepted.select("seq", "user_id"), "seq", "left").select(
        "seq", "status", "user_id", "username", "name", "role"
    )
    staff = t.staff.unionByName(accepted.select(*STAFF_COLUMNS))
    return ChangeResult(result, {"staff": staff})


def update_users(t: ShopTables, changes: DataFrame) -> ChangeResult:
    """Overwrite name and normalised role by id; the username never changes."""
    edits = changes.where((F.col("op") == "update") & F.col("user_id").isNotNull()).select(
        "seq",
        "user_id",
        F.coalesce(form_trim("name"), F.lit("")).alias("name"),
        normalise_role("role").alias("role"),
    )
    winners = _last_edit(edits, "user_id", ["name", "role"])
    current = t.staff.select("user_id", F.col("username").alias("_username"), F.lit(True).alias("_known"))
    status = winners.join(current, "user_id", "left")
    hit = F.col("_known").isNotNull()
    result = status.select(
        "user_id",
        "seq",
        F.when(hit, F.lit("updated")).otherwise(F.lit("unknown")).alias("status"),
        F.col("_username").alias("username"),
        F.when(hit, F.col("name")).alias("name"),
        F.when(hit, F.col("role")).alias("role"),
    )
    new = winners.select("user_id", F.col("name").alias("_name"), F.col("role").alias("_role"), F.lit(True).alias("_e"))
    staff = t.staff.join(new, "user_id", "left").select(
        "user_id",
        "username",
        F.when(F.col("_e"), F.col("_name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("_e"), F.col("_role")).otherwise(F.col("role")).alias("role"),
    )
    return ChangeResult(result, {"staff": staff})


def delete_users(t: ShopTables, changes: DataFrame) -> ChangeResult:
    """Delete accounts by id; refused when the account has sales."""
    ids = changes.where((F.col("op") == "delete") & F.col("user_id").isNotNull()).select("user_id").distinct()
    active = t.sale_headers.select("user_id").join(sent_if_few(ids), "user_id", "left_semi").distinct().withColumn(
        "_sold", F.lit(True)
    )
    known = t.staff.select("user_id", F.lit(True).alias("_known"))
    result = ids.join(active, "user_id", "left").join(known, "user_id", "left").select(
        "user_id",
        F.when(F.col("_sold"), F.lit("refused"))
        .when(F.col("_known"), F.lit("deleted"))
        .otherwise(F.lit("unknown"))
        .alias("status"),
    )
    deleted = result.where(F.col("status") == "deleted").select("user_id")
    return ChangeResult(result, {"staff": t.staff.join(deleted, "user_id", "left_anti")})


# Audit --------------------------------------------------------------------


def check_constraints(t: ShopTables) -> DataFrame:
    """Every violation of the schema's rules and the forms' minimums.

    One row per (table_name, rule, key); the key is the offending row's first
    column. Clean tables give no rows. Each table is read once for all rules on its rows, and
    once to count its keys; the counts also tell which references exist.
    """
    keys = {name: table.columns[0] for name, table in ((n, t.table(n)) for n in S.SHOP_TABLES)}
    counts = {name: t.table(name).groupBy(key).agg(F.count(F.lit(1)).alias("_n")) for name, key in keys.items()}

    def referring(df: DataFrame, column: str, parent: str) -> DataFrame:
        known = counts[parent].select(F.col(keys[parent]).alias(column), F.lit(True).alias(f"_has_{parent}"))
        return df.join(known, column, "left")

    usernames = t.staff.groupBy(F.lower("username").alias("_u")).agg(F.count(F.lit(1)).alias("_same"))
    tables = {
        "staff": t.staff.withColumn("_u", F.lower("username")).join(usernames, "_u", "left"),
        "inventory": t.inventory,
        "sale_headers": referring(t.sale_headers, "user_id", "staff"),
        "sale_items": referring(referring(t.sale_items, "product_id", "inventory"), "sale_id", "sale_headers"),
    }
    rules = {
        "staff": {
            "unique_username": F.col("_same") > 1,
            "role_domain": ~F.col("role").isin(*S.ROLES),
            "max_length": (F.length("username") > 100) | (F.length("name") > 100),
        },
        "inventory": {
            "max_length": F.length("name") > 100,
            "min_price": F.col("price") < 0,
            "min_stock": F.col("quantity") < 0,
        },
        "sale_headers": {"fk_user": F.col("_has_staff").isNull()},
        "sale_items": {
            "fk_sale": F.col("_has_sale_headers").isNull(),
            "fk_product": F.col("_has_inventory").isNull(),
            "min_line_quantity": F.col("quantity") < 1,
        },
    }
    result = None
    for name, df in tables.items():
        required = [F.col(c).isNull() for c in t.table(name).columns if (name, c) not in {("inventory", "name"), ("inventory", "description")}]
        broken = rules[name] | {"not_null": reduce(or_, required)}
        found = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in broken.items()]), lambda x: x.isNotNull())
        rows = df.select(F.explode(found).alias("rule"), F.col(keys[name]).alias("key"))
        repeated = counts[name].where(F.col(keys[name]).isNull() | (F.col("_n") > 1)).select(F.lit("primary_key").alias("rule"), F.col(keys[name]).alias("key"))
        part = rows.unionByName(repeated).select(F.lit(name).alias("table_name"), "rule", F.col("key").cast("bigint"))
        result = part if result is None else result.unionByName(part)
    return result.distinct()


# Reference SQL over the shop tables and feeds.

APPLY_STOCK_DELTAS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
net AS (SELECT product_id, sum(quantity) AS u FROM m GROUP BY 1)
SELECT p.product_id, p.quantity AS old_quantity, CAST(coalesce(u, 0) AS BIGINT) AS net_units,
       CAST(p.quantity - coalesce(u, 0) AS BIGINT) AS new_quantity
FROM inventory p LEFT JOIN net USING (product_id)
"""

_CART_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM cart_lines),
p AS (
  SELECT cart_id, line_no, user_id, sale_date,
    coalesce(TRY_CAST(nullif(regexp_extract(coalesce(product_id, ''), '^[ \t\n\r\v\f]*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) AS pid,
    coalesce(TRY_CAST(nullif(regexp_extract(coalesce(quantity, ''), '^[ \t\n\r\v\f]*([+-]?[0-9]+)', 1), '') AS INTEGER), 0) AS qty,
    coalesce(TRY_CAST(round(TRY_CAST(nullif(regexp_extract(coalesce(subtotal, ''),
      '^[ \t\n\r\v\f]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))', 1), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)),
      CAST(0 AS DECIMAL(10,2))) AS sub
  FROM c
)
"""

VALIDATE_CART_LINES_SQL = _CART_SQL + """
SELECT cart_id, line_no, user_id, sale_date, pid AS product_id, qty AS quantity, sub AS subtotal
FROM p WHERE pid > 0 AND qty > 0
"""

PRICE_CARTS_SQL = _CART_SQL + """, q AS (
  SELECT p.cart_id, p.line_no, p.pid AS product_id,
         CAST(least(greatest(p.qty, 1), i.quantity) AS INTEGER) AS quantity, i.price AS unit_price
  FROM p JOIN inventory i ON i.product_id = p.pid
)
SELECT cart_id, line_no, product_id, quantity, unit_price,
       CAST(unit_price * quantity AS DECIMAL(20,2)) AS subtotal,
       CAST(sum(unit_price * quantity) OVER (PARTITION BY cart_id) AS DECIMAL(20,2)) AS cart_total
FROM q
"""

CHECK_CONSTRAINTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'staff' AS table_name, 'primary_key' AS rule, user_id AS key FROM staff GROUP BY user_id HAVING count(*) > 1 OR user_id IS NULL
  UNION ALL SELECT 'inventory', 'primary_key', product_id FROM inventory GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
  UNION ALL SELECT 'sale_headers', 'primary_key', sale_id FROM sale_headers GROUP BY sale_id HAVING count(*) > 1 OR sale_id IS NULL
  UNION ALL SELECT 'sale_items', 'primary_key', sale_item_id FROM sale_items GROUP BY sale_item_id HAVING count(*) > 1 OR sale_item_id IS NULL
  UNION ALL SELECT 'staff', 'not_null', user_id FROM staff WHERE user_id IS NULL OR username IS NULL OR name IS NULL OR role IS NULL
  UNION ALL SELECT 'inventory', 'not_null', product_id FROM inventory WHERE product_id IS NULL OR price IS NULL OR quantity IS NULL
  UNION ALL SELECT 'sale_headers', 'not_null', sale_id FROM sale_headers
    WHERE sale_id IS NULL OR user_id IS NULL OR sale_date IS NULL OR total_amount IS NULL
  UNION ALL SELECT 'sale_items', 'not_null', sale_item_id FROM sale_items
    WHERE sale_item_id IS NULL OR sale_id IS NULL OR product_id IS NULL OR quantity IS NULL OR subtotal IS NULL
  UNION ALL SELECT 'staff', 'unique_username', user_id FROM staff
    WHERE lower(username) IN (SELECT lower(username) FROM staff GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'staff', 'role_domain', user_id FROM staff WHERE role IS NOT NULL AND role NOT IN ('Admin', 'Cashier')
  UNION ALL SELECT 'staff', 'max_length', user_id FROM staff WHERE length(username) > 100 OR length(name) > 100
  UNION ALL SELECT 'inventory', 'max_length', product_id FROM inventory WHERE length(name) > 100
  UNION ALL SELECT 'sale_headers', 'fk_user', sale_id FROM sale_headers h WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.user_id = h.user_id)
  UNION ALL SELECT 'sale_items', 'fk_sale', sale_item_id FROM sale_items i WHERE NOT EXISTS (SELECT 1 FROM sale_headers h WHERE h.sale_id = i.sale_id)
  UNION ALL SELECT 'sale_items', 'fk_product', sale_item_id FROM sale_items i WHERE NOT EXISTS (SELECT 1 FROM inventory p WHERE p.product_id = i.product_id)
  UNION ALL SELECT 'inventory', 'min_price', product_id FROM inventory WHERE price < 0
  UNION ALL SELECT 'inventory', 'min_stock', product_id FROM inventory WHERE quantity < 0
  UNION ALL SELECT 'sale_items', 'min_line_quantity', sale_item_id FROM sale_items WHERE quantity < 1
)
"""
