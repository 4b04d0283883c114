"""Token totals by source, language and tokenizer version, maintained from changes.

A batch of changes becomes signed counts: an inserted document adds its tokens, a deleted one takes
away what was counted for it, a revised one does both. Summed by group they are the batch's delta, and
the totals are the sum of all deltas, so an update never counts the whole corpus anew. Committing
the same batch again, after a failure or by mistake, changes nothing.
"""

from __future__ import annotations

import base64
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ("source", "lang", "version")
_DELTA = "batch long, attempt string, source string, lang string, version string, docs long, tokens long"
_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(path: str) -> tiktoken.Encoding:
    if path not in _encodings:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        _encodings[path] = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path]


def count_tokens(docs: DataFrame, rank_file: str, version: str, piece: int = 100_000) -> DataFrame:
    """doc_id, source, lang, version and tokens of each document; null and empty texts have 0.

    rank_file: a tokenizer's ranks (base64 token and rank on each line) at a path that every machine has.
    A text of over ``piece`` characters is encoded in parts, cut before a space, where the tokenizer splits too.
    """

    def parts(text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > piece:
            cut = start + piece
            while cut < len(text) and not (text[cut] == " " and text[cut - 1].isalnum()):
                cut += 1
            yield text[start:cut]
            start = cut
        yield text[start:]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(rank_file)
        for batch in batches:
            tokens = [sum(len(encoding.encode_ordinary(p)) for p in parts(x.as_py() or "")) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], batch["lang"], pa.array([version] * len(tokens), pa.string()), pa.array(tokens, pa.int64())],
                ["doc_id", *GROUP, "tokens"],
            )

    columns = "doc_id long, source string, lang string, version string, tokens long"
    return docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(count, columns)


def signed_counts(removed: DataFrame | None, added: DataFrame | None) -> DataFrame:
    """A batch's change: counts that no longer hold with sign -1, new ones with sign 1.

    Both have the columns of count_tokens. A revised document is in both, with its old and its new count.
    """
    sides = [x.withColumn("sign", F.lit(s)) for x, s in ((removed, -1), (added, 1)) if x is not None]
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])


def _deltas(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(_DELTA).parquet(f"{folder}/deltas")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _DELTA)


def commit_batch(changes: DataFrame, folder: str, batch: int) -> None:
    """Add a batch's delta to the rollup in ``folder``, unless it has one: the first complete commit of a batch counts.

    A delta has a row for each group, in one file, which appears whole or not at all. Attempts that run at the same time
    write a file each, named by when they began, and readers take the earliest.
    """
    if not _deltas(changes.sparkSession, folder).where(F.col("batch") == batch).isEmpty():
        return
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    delta = changes.groupBy(*GROUP).agg(F.sum("sign").alias("docs"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    rows = delta.select(F.lit(batch).cast("long").alias("batch"), F.lit(attempt).alias("attempt"), *GROUP, "docs", "tokens")
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/deltas")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """source, lang, version, docs and tokens over all committed batches.

    Groups that all documents have left are gone. A null source or language is a group of its own.
    """
    deltas = _deltas(spark, folder)
    chosen = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    summed = deltas.join(chosen, ["batch", "attempt"]).groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    return summed.where((F.col("docs") != 0) | (F.col("tokens") != 0))
