"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a maximal run of bytes that a *fold* table maps to a non-zero byte; the mapped bytes are
what is hashed, so a table can lower-case letters or drop punctuation. All tables work on UTF-8
bytes: every byte of a non-ASCII character is a word byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACES = bytes([0x20, *range(0x09, 0x0E)])


def fold_table(separators: bytes = _SPACES, lower: bool = False) -> np.ndarray:
    """For each byte the byte to hash, or 0 where words end."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A") : ord("Z") + 1] += 32
    # a NUL is a word byte unless it is listed: map it to a value that UTF-8 never uses
    table[0] = 0xFF
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words end at ASCII white space and are taken unchanged.
PLAIN = fold_table()
#: As PLAIN, with A-Z lower-cased.
LOWER = fold_table(lower=True)
#: Words are runs of ASCII letters and digits or non-ASCII characters, A-Z lower-cased.
LETTERS = fold_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20240101)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0..n-1 modulo 2 ** 64; the longest table so far is kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter all 64 bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of some texts, one after the other.

    hashes: one per word. doc: for each text the index of its first word, then the number of words.
    start, end: byte range of each word in data, which holds the texts in UTF-8.
    """

    __slots__ = ("_sums", "data", "doc", "end", "hashes", "start")

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold: np.ndarray):
        self.data = data
        codes = fold[data]
        inside = codes != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]  # words never reach into the next text
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[codes] * _power_table(_BASE, len(data)), out=sums[1:])
        self._sums = sums
        self.hashes = self._between(self.end)
        self.doc = np.searchsorted(self.start, offsets)

    def _between(self, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[self.start]) * _power_table(_INVERSE, len(self.data) + 1)[self.start])

    def prefix_hashes(self, n: int) -> np.ndarray:
        """One hash per word, of its first n bytes."""
        return self._between(np.minimum(self.end, self.start + n))

    def parts(self, marks: bytes) -> np.ndarray:
        """A number for each word that changes after any of the marks and with each text."""
        is_mark = np.zeros(256, bool)
        is_mark[np.frombuffer(marks, np.uint8)] = True
        return np.cumsum(is_mark[self.data])[self.start] + self.doc_of_word()

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.doc) - 1), np.diff(self.doc))

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every k consecutive words of a text, and the index of the first of them."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        h = rolling(self.hashes, k)
        whole = np.ones(n, bool)
        for edge in range(1, k):  # runs that would begin up to k - 1 words before a text's end
            at = self.doc[1:] - edge
            whole[at[(at >= 0) & (at < n)]] = False
        at = np.flatnonzero(whole)
        return h[at], at


def rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every k consecutive values, by doubling: each run is built from two shorter ones."""
    out, length = None, 0
    power, size = hashes, 1
    while True:
        if k & size:
            out = power if out is None else mix(out[: len(power) - length] * np.uint64(_BASE) + power[length:]) if len(power) > length else power[:0]
            length += size
        size *= 2
        if size > k:
            return out[: max(0, len(hashes) - k + 1)]
        half = size // 2
        power = mix(power[:-half] * np.uint64(_BASE) + power[half:]) if len(power) > half else power[:0]


class Lookup:
    """Finds a set of 64-bit values in long arrays; a bit for each low part rules out most at once."""

    def __init__(self, wanted: np.ndarray):
        self.wanted = np.unique(wanted)
        bits = min(24, max(12, int(32 * len(self.wanted)).bit_length()))
        self.mask = np.uint64((1 << bits) - 1)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.wanted & self.mask] = True

    def positions(self, values: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.seen[values & self.mask])
        return at[self.index(values[at]) >= 0]

    def index(self, values: np.ndarray) -> np.ndarray:
        """Index of each value in wanted, or -1."""
        if not len(self.wanted):
            return np.full(len(values), -1)
        i = np.minimum(np.searchsorted(self.wanted, values), len(self.wanted) - 1)
        return np.where(self.wanted[i] == values, i, -1)


def text_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about most_bytes; a longer text makes a run of its own.

    Yields the first row, the row after the last, their UTF-8 bytes and the offsets in them. Null
    texts are empty.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        stop = min(stop, n)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def words_of(texts: pa.Array, fold: np.ndarray = PLAIN, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, Words]]:
    """The words of a text column by runs of rows: first row, row after the last, Words."""
    for row, stop, data, offsets in text_slices(texts, most_bytes):
        yield row, stop, Words(data, offsets, fold)
