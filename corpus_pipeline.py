"""Turn a table of raw documents into a training mix, stage by stage.

Each stage is written as Parquet to the shared folder and read again by the next, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import decontamination, mixing, near_duplicates, quality_rules, substring_dedup
from tillsight.llm.keys import has_unique_ids, row_key
from tillsight.llm.queries import MIX_WEIGHTS
from tillsight.sources.store import run_folder


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of docs with a doc_id in ids; a missing one counts as a value."""
    chosen = ids.select(F.col("doc_id").alias("_chosen"))
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_chosen")), "left_semi")


def _keyed(docs: DataFrame) -> DataFrame:
    """text and row of each document under a doc_id that is never missing and that only repeated rows share."""
    return docs.select(row_key(docs).alias("doc_id"), "text", F.struct("*").alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that neither the base rules nor the learned quality rules reject.

    Rows that share a doc_id, or have none, stay if any of them is good.
    """
    return _only(docs, quality_rules.judge_quality(docs, spark.read.parquet(f"{root}/labels.parquet")).where("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group with four fifths of their five-word shingles in common.

    Of repeated rows one stays. A document without a doc_id stays only if its whole group has none.
    """
    group = lambda x: near_duplicates.group_near_duplicates(x, percent=80, k=5, counted=0.22)
    if has_unique_ids(docs):
        return _only(docs, group(docs).where("doc_id = component_id"))
    once = _keyed(docs).dropDuplicates(["doc_id"])
    members = once.select("doc_id", F.col("row.doc_id").alias("id")).join(group(once), "doc_id")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id")).alias("first"))
    return _only(once, first.select("first.doc_id")).select([f"row.{c}" for c in docs.columns])


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages of 35 words or more that occur more than once; texts without any stay as they are."""
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, F.col("kept")).otherwise(F.col("row.text")), "n_chars": F.when(changed, F.length("kept").cast("long")).otherwise(F.col("row.n_chars"))}
    return substring_dedup.find_repeats(docs, length=35).select([new.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item; each row is judged by its own text."""
    keyed = _keyed(docs)
    found = decontamination.find_benchmark_items(keyed, spark.read.parquet(f"{root}/benchmark.parquet"))
    return keyed.join(found.select("doc_id"), "doc_id", "left_anti").select([f"row.{c}" for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with the number of words taken from each, repeats counted.

    Of repeated rows each takes what the one that is first in the mix takes.
    """
    keyed = docs.select(row_key(docs).alias("doc_id"), "source", "text", F.struct("*").alias("row"))
    taken = mixing.mix(keyed, MIX_WEIGHTS, share=1.5, most_epochs=2).groupBy("doc_id").agg(F.max("taken").alias("taken")).where("taken > 0")
    return keyed.select("doc_id", "row").join(taken, "doc_id").select(*[f"row.{c}" for c in docs.columns if c != "taken"], "taken")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
