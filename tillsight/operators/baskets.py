"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.sizes import parts_for
from tillsight.sources.tables import ShopTables

#: Products of a basket that one row pairs with the rest; a larger basket is dealt out in such parts.
PART = 50


def _pairs(baskets: DataFrame) -> DataFrame:
    """``a, b``: every pair of products of each basket once, a before b; ``baskets`` holds sorted arrays and the part's ``start``."""
    first = baskets.select("basket", "start", F.posexplode(F.slice("basket", F.col("start") + 1, PART)).alias("_i", "a"))
    after = F.col("start") + F.col("_i") + 2
    return first.where(after <= F.size("basket")).select("a", F.explode(F.slice("basket", after, F.size("basket"))).alias("b"))


def bought_together(t: ShopTables, k: int = 5) -> DataFrame:
    """Per product the ``k`` products found in most sales with it: ``product_id, position, other_id, other_name, sales_together, share``.

    Products of a sale are gathered once. A very large basket is dealt out by parts, so that no task makes all its
    pairs. Pairs are counted and ranked in more tasks the more lines there are, so that a task's memory stays the same.
    """
    lines = t.sale_items.select("sale_id", "product_id").join(t.inventory.select("product_id"), "product_id", "left_semi")
    baskets = lines.groupBy("sale_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    several = baskets.where(F.size("basket") > 1).withColumn("start", F.explode(F.expr(f"sequence(0, size(basket) - 1, {PART})")))
    large = F.size("basket") > PART
    pairs = _pairs(several.where(~large)).unionByName(_pairs(several.where(large).repartition("sale_id", "start")))
    counts = pairs.repartition(parts_for(t.sale_items), "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("sales_together"))
    both = counts.select(
        F.explode(F.array(F.struct(F.col("a").alias("p"), F.col("b").alias("o")), F.struct(F.col("b").alias("p"), F.col("a").alias("o")))).alias("x"), "sales_together"
    ).select(F.col("x.p").alias("product_id"), F.col("x.o").alias("other_id"), "sales_together")
    best = Window.partitionBy("product_id").orderBy(F.col("sales_together").desc(), "other_id")
    top = both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    sold = baskets.select(F.explode("basket").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("_sales"))
    names = t.inventory.select(F.col("product_id").alias("other_id"), F.col("name").alias("other_name"))
    return top.join(sold, "product_id").join(names, "other_id").select(
        "product_id", F.col("position").cast("int"), "other_id", "other_name", "sales_together", (F.col("sales_together") / F.col("_sales")).alias("share")
    )


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT sale_id, product_id FROM sale_items JOIN inventory USING (product_id)),
n AS (SELECT product_id, count(*) AS sales FROM b GROUP BY 1),
c AS (SELECT x.product_id, y.product_id AS other_id, count(*) AS together
      FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, other_id) AS position FROM c)
SELECT r.product_id, CAST(position AS INTEGER) AS position, other_id, p.name AS other_name, CAST(together AS BIGINT) AS sales_together,
       together / n.sales AS share
FROM r JOIN n USING (product_id) JOIN inventory p ON p.product_id = other_id WHERE position <= 5
"""
