"""Mix sources to target weights by cutting a random order of each source at its exact budget.

Every document gets a hash-random key. Within a source, documents are ordered by key, and a running
total of their sizes decides which the budget still reaches; a budget beyond the source's size takes
whole passes (epochs) first. A source of any size is spread over key ranges: the running total adds
up within a range and starts from the total of the ranges before it, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.store import cut_lineage

#: Words are runs of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    words = F.split(text, WHITE_SPACE)
    edges = F.when(F.element_at(words, 1) == "", 1).otherwise(0) + F.when(
        (F.size(words) > 1) & (F.element_at(words, -1) == ""), 1
    ).otherwise(0)
    return F.coalesce((F.size(words) - edges), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``weight``: the given weights in turn, over the sources in code-point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, (rank - 1) % len(weights)))


def source_targets(sources: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """Add ``target``: each source's part of ``share`` times all sizes, in proportion to its weight.

    sources: source, source_size, weight (above 0), one row per source. A target stops at
    ``most_epochs`` times the source's size and the excess goes to the others by weight, until none is
    above. With sources in order of size per weight, those that stop are a first part of the list:
    a source stops where the level left for it and all later ones would exceed its own.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (
        sources.withColumn("_most", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("_level", F.col("_most") / F.col("weight"))
        .withColumn("_all", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_left", (F.col("_all") - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("_common", F.max(F.when(F.col("_left") <= F.col("_level"), F.col("_left"))).over(everything))
    )
    target = F.least("_most", F.coalesce(F.col("_common") * F.col("weight"), F.col("_most")))
    return levels.select(*sources.columns, target.alias("target"))


def mix(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 0,
    rows_per_range: int = 5_000,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    docs: doc_id, source, text; other columns are ignored. Returns doc_id, size, source_size, target
    (its source's), taken. The words taken from a source add up to its target, rounded down; the document at the
    cut is taken in part. A document without words, or with a null text, takes 0. A null source is a
    source of its own. The order depends on doc_id and seed alone, so reruns agree; rows that repeat
    a doc_id count one by one. An empty table gives an empty result.
    """
    sized = cut_lineage(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))).alias("_key"),
        )
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(cyclic_weights(sources, weights), share, most_epochs).withColumnRenamed("source", "_source")
    ranged = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_range", F.floor(F.col("_key") * F.ceil(F.col("_rows") / rows_per_range))
    )
    ranges = ranged.groupBy("source", "_range").agg(F.sum("size").alias("_total"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        F.col("source").alias("_source2"),
        F.col("_range").alias("_range2"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"),
    )
    within = (
        Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = (
        ranged.withColumn("_end", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("_source2")) & (F.col("_range") == F.col("_range2")))
        .withColumn("_before", F.col("_start") + F.col("_end") - F.col("size"))
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor(F.col("target")) - epochs * F.col("source_size") - F.col("_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"))
