"""Remove passages that repeat anywhere in a corpus, word for word.

Every run of ``length`` words (a window) is judged: does the same run start anywhere else? A window is
filed under the smallest hash among its short word sequences, so equal windows meet in one shard,
whatever stands around them. Neighbouring windows mostly share that hash and travel as one piece of
text. Pieces whose hash no other piece has are done. Of the others, equal ones are sent once, with
their number; each shard builds an FM-index of its pieces and streams them through it: backward search gives matching
statistics, and places where they reach the full length are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.llm.fm_index import FMIndex
from tillsight.llm.keys import row_key
from tillsight.llm.words import PLAIN, Words, mix, rolling, words_of
from tillsight.sources.store import run_folder

#: Words in the sequences whose smallest hash files a window.
_ANCHOR = 6
#: Bits of a long: no piece may have more windows, so length stays below this plus _ANCHOR.
_MOST = 62


def _pieces(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of each piece of some texts.

    The windows of a piece have their anchor at the same place, so there are fewer of them than words in a window.
    """
    _, windows = words.shingles(length)
    if not len(windows):
        return windows, windows, np.empty(0, np.uint64)
    least = rolling(words.hashes, _ANCHOR)
    where = np.arange(len(least), dtype=np.int32)
    width, have = length - _ANCHOR + 1, 1
    while have < width:  # the first of the smallest among ever more neighbours
        step = min(have, width - have)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        where = np.where(later, where[step:], where[:-step])
        have += step
    where = where[windows]
    begin = np.flatnonzero((np.diff(where, prepend=-1) != 0) | (np.diff(windows, prepend=-2) != 1))
    return windows[begin], np.diff(begin, append=len(windows)), least[windows[begin]]


def _find_pieces(docs: DataFrame, length: int) -> DataFrame:
    """key, start (word), n (windows), anchor and digest (hash of all words) of every piece."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, words in words_of(batch["text"], PLAIN):
                first, n, anchor = _pieces(words, length)
                whole = rolling(words.hashes, length)
                digest = mix(whole[first] ^ mix(whole[first + n - 1] + n.astype(np.uint64)))
                text = np.searchsorted(words.doc, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].take(pa.array(row + text)),
                        pa.array((first - words.doc[text]).astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                        pa.array(anchor.view(np.int64)),
                        pa.array(digest.view(np.int64)),
                    ],
                    ["key", "start", "n", "anchor", "digest"],
                )

    return docs.mapInArrow(find, "key long, start int, n int, anchor long, digest long")


def _with_words(chosen: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """anchor, digest, copies and words (their hashes) of chosen pieces."""
    by_text = chosen.groupBy("key").agg(F.collect_list(F.struct("start", "n", "anchor", "digest", "copies")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, words in words_of(batch["text"], PLAIN):
                own = batch["pieces"].slice(row, stop - row)
                pieces = own.flatten()
                start = pieces.field("start").to_numpy() + np.repeat(words.doc[:-1], own.value_lengths().to_numpy())
                size = pieces.field("n").to_numpy().astype(np.int64) + length - 1
                offsets = np.concatenate([[0], np.cumsum(size)])
                at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
                hashes = (words.hashes[at] >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()  # 48 bits tell words apart
                binary = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((offsets * 6).astype(np.int32)), pa.py_buffer(hashes)])
                yield pa.RecordBatch.from_arrays([pieces.field("anchor"), pieces.field("digest"), pieces.field("copies"), binary], ["anchor", "digest", "copies", "words"])

    return docs.join(by_text, "key").select("text", "pieces").mapInArrow(cut, "anchor long, digest long, copies long, words binary")


def _search(pieces: DataFrame, length: int, shard: int) -> DataFrame:
    """digest and repeated (a bit per window) of the pieces with any repeated window.

    Rows come in order of anchor. An index takes whole anchors, up to about ``shard`` words.
    """

    def index(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        words = table["words"].combine_chunks() if isinstance(table["words"], pa.ChunkedArray) else table["words"]
        sizes = np.array([len(x.as_buffer()) for x in words], np.int64) // 6
        raw = np.frombuffer(b"".join(x.as_buffer() for x in words), np.uint8).reshape(-1, 6)
        wide = np.zeros((len(raw), 8), np.uint8)
        wide[:, :6] = raw
        _, symbols = np.unique(wide.view("<u8").ravel(), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        found = FMIndex(symbols + 1, bounds, table["copies"].to_numpy(), length).repeated()
        bits = found.astype(np.int64) << np.minimum(np.arange(len(found)) - np.repeat(bounds[:-1], sizes), 62)
        repeated = np.bitwise_or.reduceat(bits, bounds[:-1])
        some = pa.array(repeated != 0)
        return pa.RecordBatch.from_arrays([table["digest"].combine_chunks().filter(some), pa.array(repeated).filter(some)], ["digest", "repeated"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                anchors = part["anchor"].to_numpy()
                if size >= shard:
                    last = waiting[-1]["anchor"][-1].as_py()
                    rest = int(np.searchsorted(anchors, last, "right"))
                    if rest < len(anchors):
                        yield index([*waiting, part.slice(0, rest)])
                        waiting, size, part = [], 0, part.slice(rest)
                waiting.append(part)
                size += part["words"].nbytes // 6
        if waiting:
            yield index(waiting)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "digest long, repeated long")


def find_repeats(docs: DataFrame, length: int = 35, shard: int = 300_000) -> DataFrame:
    """As remove_repeats, with all columns of docs as one column ``row`` in place of doc_id."""
    spark = docs.sparkSession
    key = row_key(docs).alias("key")
    texts = docs.select(key, "text")
    pieces = _find_pieces(texts, length)
    shared = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("anchor")
    folder = run_folder(spark, "remove_repeats")
    pieces.join(shared, "anchor").write.parquet(folder)
    met = spark.read.parquet(folder)
    one = F.min(F.struct("key", "start", "n")).alias("one")
    chosen = met.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"), one).select("anchor", "digest", "copies", "one.*")
    repeated = _search(_with_words(chosen, texts, length), length, shard)
    spans = met.join(repeated, "digest").groupBy("key").agg(F.collect_list(F.struct("start", "repeated")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, spans in zip(batch["row"].field("text"), batch["spans"]):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if spans.is_valid:
                    own = spans.values
                    bits = (own.field("repeated").to_numpy()[:, None] >> np.arange(_MOST + 1)) & 1
                    windows = (own.field("start").to_numpy()[:, None] + np.arange(_MOST + 1))[bits == 1]
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, windows, 1)
                    np.add.at(edges, windows + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["row", "n_words", "n_removed", "kept"],
            )

    rows = docs.select(key, F.struct("*").alias("row")).join(spans, "key", "left").select("row", "spans")
    counts = StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return rows.mapInArrow(keep, StructType([rows.schema["row"], *counts]))


def remove_repeats(docs: DataFrame, length: int = 35, shard: int = 300_000) -> DataFrame:
    """doc_id, n_words, n_removed and kept: the words of each document that no repeated window covers, joined by spaces.

    docs: doc_id, text; other columns are ignored. Words are runs of anything but ASCII white space, taken
    unchanged. A window is ``length`` consecutive words of one document; it is repeated if the same words start
    anywhere else, in the same document too. All places of a repeated passage are removed. Texts under ``length`` words stay whole; null and
    empty ones have no words. Rows that repeat a doc_id, or lack one, are documents of their own. shard: words in one index, which bounds a
    task's memory. length is at most 67, as a long marks the windows of a piece.
    """
    if length >= _MOST + _ANCHOR:
        raise ValueError(f"windows have under {_MOST + _ANCHOR} words, not {length}")
    found = find_repeats(docs.select(F.col("doc_id").cast("long"), "text"), length, shard)
    return found.select("row.doc_id", "n_words", "n_removed", "kept")
