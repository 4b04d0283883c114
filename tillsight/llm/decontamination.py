"""Find benchmark items inside documents: MinHash containment search by item size, then an exact check.

A short item inside a long document has next to no Jaccard similarity with it, so equal MinHash
signatures of the two can't be expected. Instead the items are partitioned by size, and each partition has a
signature length of its own: the so many smallest shingle hashes of an item that a document which
holds the threshold's share of the item can't miss them all. Documents are searched for those hashes,
whatever their length, and each hit is verified by the exact share of the item's shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import LETTERS, Lookup, words_of


def _item_shingles(items: DataFrame, k: int) -> DataFrame:
    """item_id, the words in a shingle, and the item's distinct shingle hashes, sorted.

    An item under k words is one shingle of all its words; without words it has none.
    """

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets = np.zeros(batch.num_rows, np.int32), [()] * batch.num_rows
            for row, stop, words in words_of(batch["text"], LETTERS):
                own = np.minimum(np.diff(words.doc), k)
                sizes[row:stop] = own
                for size in np.unique(own[own > 0]).tolist():
                    hashes, at = words.shingles(size)
                    bounds = np.searchsorted(at, words.doc)
                    for i in np.flatnonzero(own == size).tolist():
                        sets[row + i] = np.unique(hashes[bounds[i] : bounds[i + 1]]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], pa.array(sizes), pa.array(sets, pa.list_(pa.int64()))], ["item_id", "size", "shingles"]
            )

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(hash_items, "item_id long, size int, shingles array<long>")


class _Index:
    """The signatures of some items, and their shingles for the exact check."""

    def __init__(self, items: list[tuple[int, list[int]]], threshold: float):
        self.ids = [i for i, _ in items]
        self.shingles = [np.array(s, np.int64).view(np.uint64) for _, s in items]
        self.least = [math.ceil(threshold * len(s) - 1e-9) for s in self.shingles]
        self.signatures: dict[int, list[int]] = {}
        for n, s in enumerate(self.shingles):
            partition = 1 << (len(s) - 1).bit_length()  # items of over half this size and up to it
            length = partition - math.ceil(threshold * partition - 1e-9) + 1
            for h in s[:length].tolist():  # they are sorted
                self.signatures.setdefault(h, []).append(n)
        self.lookup = Lookup(np.fromiter(self.signatures, np.uint64, len(self.signatures)))

    def search(self, hashes: np.ndarray, at: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Document (its index), item and containment, for every pair that meets the threshold."""
        hits = self.lookup.positions(hashes)
        docs = np.searchsorted(doc, at[hits], "right") - 1
        bounds = np.searchsorted(at, doc)
        for d in np.unique(docs):
            own = np.unique(hashes[bounds[d] : bounds[d + 1]])
            for n in sorted({n for h in np.unique(hashes[hits[docs == d]]).tolist() for n in self.signatures[h]}):
                s = self.shingles[n]
                held = int((own[np.minimum(np.searchsorted(own, s), len(own) - 1)] == s).sum())
                if held >= self.least[n]:
                    yield int(d), self.ids[n], held / len(s)


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, k: int = 5, most_shingles: int = 2_000_000
) -> DataFrame:
    """Pairs of a document and an item it holds: doc_id, item_id, containment.

    docs: doc_id, text. items: item_id, text. Other columns are ignored. containment is the share of
    the item's distinct k-word shingles that the document has, at least ``threshold``. An item under k words
    is found where all its words stand in a row. Words are runs of ASCII letters and digits or non-ASCII characters, A-Z
    lower-cased. Items without words, empty or null are never found. Repeated rows give repeated pairs.

    The items are searched in blocks of about ``most_shingles`` shingles, which is what each
    executor holds at a time; a larger benchmark takes more passes over the documents.
    """
    shingles = _item_shingles(items, k).where(F.size("shingles") > 0)
    total = shingles.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = math.ceil(total / most_shingles)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")
    for block in range(blocks):
        own = shingles.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(blocks)) == block)
        by_size: dict[int, list] = {}
        for r in own.collect():
            by_size.setdefault(r["size"], []).append((r["item_id"], r["shingles"]))
        sent = docs.sparkSession.sparkContext.broadcast(by_size)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            indexes = {size: _Index(held, threshold) for size, held in sent.value.items()}
            for batch in batches:
                ids, pairs = batch["doc_id"], []
                for row, _, words in words_of(batch["text"], LETTERS):
                    for size, index in indexes.items():
                        pairs += [(row + d, i, c) for d, i, c in index.search(*words.shingles(size), words.doc)]
                rows, found_items, shares = zip(*pairs) if pairs else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows, pa.int64())), pa.array(found_items, pa.int64()), pa.array(shares, pa.float64())],
                    ["doc_id", "item_id", "containment"],
                )

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, found.schema))
    return found
