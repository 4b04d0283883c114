"""What the catalogue no longer shows: its stock day by day, and the product versions that edits overwrite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import utc_day
from tillsight.functions.ids import assign_dense_ids
from tillsight.operators import changes as ch
from tillsight.sources.tables import ShopTables

VALUES = ["name", "description", "price", "quantity"]


def stock_history(inventory: DataFrame, movements: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Opening stock, units sold and received, and closing stock per product and day with a movement or delivery.

    A day is the UTC day on which the feeds delivered a row. ``inventory`` holds the stock before all of them. Each movement and
    delivery counts once, those of unknown products not at all, and stock may fall below zero. Rows are summed per
    product and day before the running total, so even the best-selling product has one row a day there.
    """
    none = F.lit(0).cast("bigint")
    sold = movements.dropDuplicates(["movement_id"]).groupBy("product_id", utc_day("arrived_at").alias("day")).agg(
        F.sum("quantity").alias("units_sold"), none.alias("units_received")
    )
    received = deliveries.dropDuplicates(["delivery_id"]).groupBy("product_id", utc_day("arrived_at").alias("day")).agg(
        none.alias("units_sold"), F.sum("quantity").alias("units_received")
    )
    days = sold.unionByName(received).groupBy("product_id", "day").agg(
        *[F.coalesce(F.sum(c), none).alias(c) for c in ("units_sold", "units_received")]
    )
    so_far = F.sum(F.col("units_received") - F.col("units_sold")).over(Window.partitionBy("product_id").orderBy("day"))
    closing = (F.col("quantity") + F.col("_so_far")).cast("bigint")
    return (
        days.withColumn("_so_far", so_far)
        .join(inventory.select("product_id", "quantity"), "product_id")
        .select(
            "product_id", "day", (closing + F.col("units_sold") - F.col("units_received")).alias("opening_stock"),
            "units_sold", "units_received", closing.alias("closing_stock"),
        )
    )


STOCK_HISTORY_SQL = """
WITH f AS (
  SELECT DISTINCT 'm' AS feed, movement_id AS id, product_id, arrived_at, quantity AS sold, 0 AS received FROM stock_movements
  UNION ALL SELECT DISTINCT 'd', delivery_id, product_id, arrived_at, 0, quantity FROM stock_deliveries
), d AS (
  SELECT product_id, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(sold) AS sold, sum(received) AS received FROM f GROUP BY 1, 2
), r AS (
  SELECT d.*, p.quantity + sum(received - sold) OVER (PARTITION BY product_id ORDER BY day) AS closing FROM d JOIN inventory p USING (product_id)
)
SELECT product_id, day, CAST(closing + sold - received AS BIGINT) AS opening_stock, CAST(sold AS BIGINT) AS units_sold,
       CAST(received AS BIGINT) AS units_received, CAST(closing AS BIGINT) AS closing_stock
FROM r
"""


def catalogue_history(
    t: ShopTables, changes: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Every version of every product that a batch of catalogue changes leaves or overwrites, with the time it held.

    ``version`` counts from 1, in the order of ``seq``. ``valid_from`` and ``valid_to`` are the times of the changes that
    began and ended it: null if it stood before the batch, or still stands. The versions without ``valid_to`` are the
    catalogue that :func:`tillsight.operators.changes.apply_catalogue_changes` leaves.

    Versions are numbered along one ordering of all changes, spread over all tasks, so a product that is edited very often
    needs no task of its own. Products without a change that took effect pass through without a shuffle of their own.
    """
    status = ch.apply_catalogue_changes(t, changes, materialize).result.where(F.col("status").isin("added", "updated", "deleted"))
    typed = ch.clean_product_fields(changes.where(F.col("op") != "delete")).select("seq", *VALUES)
    times = changes.select("seq", F.col("changed_at").alias("valid_from"))
    changed = status.select("seq", "product_id", (F.col("status") == "deleted").alias("_gone")).join(times, "seq").join(typed, "seq", "left")
    touched = status.where(F.col("status") != "added").select("product_id").distinct()
    before = t.inventory.withColumns({"seq": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast("timestamp_ntz"), "_gone": F.lit(False)})
    events = before.join(touched, "product_id", "left_semi").unionByName(changed)
    zero = t.inventory.sparkSession.range(1).select(F.lit(0).alias("base"))
    # Nulls sort first, so the row from before the batch leads its product.
    placed = assign_dense_ids(events, ["product_id", "seq"], zero, "_place")
    first = placed.groupBy("product_id").agg(F.min("_place").alias("_first"))
    following = placed.select("product_id", (F.col("_place") - 1).alias("_place"), F.col("valid_from").alias("valid_to"))
    versions = placed.where("not _gone").join(following, ["product_id", "_place"], "left").join(first, "product_id")
    columns = ["product_id", "version", *VALUES, "valid_from", "valid_to"]
    untouched = before.join(touched, "product_id", "left_anti").withColumns(
        {"version": F.lit(1), "valid_to": F.lit(None).cast("timestamp_ntz")}
    )
    return versions.withColumn("version", (F.col("_place") - F.col("_first") + 1).cast("int")).select(*columns).unionByName(untouched.select(*columns))
