"""One job per operator: each takes (spark, root), where root holds the tables as <name>.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    decontamination,
    fill_in_middle,
    license_scan,
    main_text,
    mixing,
    quality_rules,
    substring_dedup,
    toxicity,
    url_filter,
    whitening,
)

#: Source weights of the standard mix, in turn over the sources in code-point order.
MIX_WEIGHTS = [3, 1, 2]

#: The longest rule that fits an address decides.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words to take from each document for a mix of 1.5 times all words, no document over twice."""
    return mixing.mix(_table(spark, root, "documents"), MIX_WEIGHTS, share=1.5, most_epochs=2)


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Keep or reject every document by base rules and rules learned from the labels."""
    return quality_rules.judge_quality(_table(spark, root, "documents"), _table(spark, root, "labels")).drop("rule")


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontamination.find_benchmark_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan.scan_licenses(_table(spark, root, "documents"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that aren't held out."""
    return toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that repeat, as a checksum."""
    kept = substring_dedup.remove_repeats(_table(spark, root, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middles(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example and rebuilt from it, as checksums."""
    examples = fill_in_middle.restore(fill_in_middle.fill_in_middle(_table(spark, root, "documents")))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256")
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, root, "pages"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four leading components, scaled to unit variance."""
    return whitening.whiten(_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
