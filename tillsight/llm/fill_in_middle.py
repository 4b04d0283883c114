"""Fill-in-the-middle examples: move the middle of a text to its end, behind marks, and back.

A text is cut in two places into prefix, middle and suffix. A model that reads ``<P>prefix<S>suffix<M>middle`` from left to
right learns to write what fits between two given parts.

The texts of a batch are one array of bytes, and so are the results. Every part of a text moves as a whole, so the
difference arrays hold one entry per part: how much farther it moves than the part before. Their cumulative sum is the
displacement of every byte, and one scatter writes all results. The inverse finds the marks in the results, builds the
same displacements from them and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.words import text_slices

#: What stands before prefix, suffix and middle: three bytes each.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def _displacements(starts: np.ndarray, moves: np.ndarray, n: int) -> np.ndarray:
    """For each of n bytes how far it moves: part i starts at starts[i] (never falling) and moves by moves[i]."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, np.diff(moves, prepend=0))
    return np.cumsum(steps[:n])


def _marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks stand in texts, and the text of each."""
    letter = np.isin(data[1:-1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])
    at = np.flatnonzero((data[:-2] == PREFIX[0]) & letter & (data[2:] == PREFIX[2]))
    text = np.searchsorted(offsets, at, "right") - 1
    whole = at + 3 <= offsets[text + 1]
    return at[whole], text[whole]


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _transform(data: np.ndarray, offsets: np.ndarray, h: np.ndarray, plain_percent: int, spm_percent: int):
    """Form (0 plain, 1 psm, 2 spm), characters in all, in the prefix and in the middle, and the result of each text."""
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(chars, offsets)
    n = np.diff(first)
    cuts = np.sort(h[:2] % (n + 1), axis=0)
    form = np.where(h[3] % 100 < spm_percent, 2, 1)
    form[(n == 0) | (h[2] % 100 >= 100 - plain_percent)] = 0
    form[_marks(data, offsets)[1]] = 0

    start, end = offsets[:-1], offsets[1:]
    byte_of = np.append(chars, len(data))
    one, two = (np.where(form > 0, byte_of[first[:-1] + c], end) for c in cuts)
    prefix, middle, suffix = one - start, two - one, end - two
    out = np.append(0, np.cumsum(end - start + 9 * (form > 0)))
    # where the mark before each part stands in the result
    to_prefix = out[:-1] + np.where(form == 2, 3 + suffix, 0)
    to_suffix = out[:-1] + np.where(form == 2, 0, 3 + prefix)
    to_middle = out[:-1] + 6 + prefix + suffix
    moves = [np.where(form > 0, to_prefix + 3, out[:-1]) - start, to_middle + 3 - one, to_suffix + 3 - two]
    moved = np.empty(out[-1], np.uint8)
    shift = _displacements(np.stack([start, one, two], 1).ravel(), np.stack(moves, 1).ravel(), len(data))
    moved[np.arange(len(data)) + shift] = data
    for mark, at in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        for i, byte in enumerate(mark):
            moved[at[form > 0] + i] = byte
    return form, n, *(np.where(form > 0, c, -1) for c in (cuts[0], cuts[1] - cuts[0])), _strings(moved, out)


def _restore(data: np.ndarray, offsets: np.ndarray, moved: np.ndarray) -> pa.Array:
    """The texts that results were made from; moved: whether a result has marks."""
    start, end = offsets[:-1].copy(), offsets[1:]
    at, text = _marks(data, offsets)
    kinds = data[at + 1]
    where = {mark: np.full(len(start), -1, np.int64) for mark in (PREFIX, SUFFIX, MIDDLE)}
    for mark, place in where.items():
        own = (kinds == mark[1]) & moved[text]
        place[text[own]] = at[own]
    p, s, m = where[PREFIX], where[SUFFIX], where[MIDDLE]
    prefix = np.where(moved, np.where(p < s, s, m) - p - 3, end - start)
    suffix = np.where(moved, np.where(p < s, m, p) - s - 3, 0)
    middle = np.where(moved, end - m - 3, 0)
    out = np.append(0, np.cumsum(prefix + middle + suffix))
    starts = np.stack([out[:-1], out[:-1] + prefix, out[:-1] + prefix + middle], 1)
    sources = np.stack([np.where(moved, p + 3, start), m + 3, s + 3], 1)
    shift = _displacements(starts.ravel(), (sources - starts).ravel(), out[-1])
    return _strings(data[np.arange(out[-1]) + shift], out)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars and output.

    docs: doc_id, text; other columns are ignored. n counts the characters (code points) of the whole text. form is psm
    (prefix, suffix, middle), for about spm_percent of the texts spm (suffix, prefix, middle), and plain where the text
    stays as it is: for about plain_percent of the texts, and for all that are empty or hold a mark. prefix_chars and
    middle_chars are null for plain texts.

    Cuts and form depend on seed and doc_id only, so reruns agree and repeated rows are treated alike. A missing text is
    empty; rows without a doc_id share one draw.
    """
    forms = pa.array(["plain", "psm", "spm"])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = np.stack([batch[f"h{i}"].to_numpy() for i in range(4)])
            for row, stop, data, offsets in text_slices(batch["text"]):
                form, n, prefix, middle, output = _transform(data, offsets, h[:, row:stop], plain_percent, spm_percent)
                chars = [pa.array(c, pa.int64(), mask=form == 0) for c in (prefix, middle)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][row:stop], pa.array(n, pa.int64()), forms.take(pa.array(form)), *chars, output],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i}") for i in range(4)]
    columns = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long"), "text", *draws).mapInArrow(transform, columns)


def restore(examples: DataFrame) -> DataFrame:
    """examples (form and output as fill_in_middle returns them, other columns kept) with the text each was made from in text."""
    examples = examples.drop("text")
    columns = examples.columns

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = pc.not_equal(batch["form"], "plain").to_numpy(zero_copy_only=False)
            for row, stop, data, offsets in text_slices(batch["output"]):
                own = batch.slice(row, stop - row)
                yield pa.RecordBatch.from_arrays([*own.columns, _restore(data, offsets, moved[row:stop])], [*columns, "text"])

    return examples.mapInArrow(back, T.StructType([*examples.schema.fields, T.StructField("text", T.StringType())]))
