"""Find license notices in long documents by an exact set-similarity join with templates.

A text block matches a template if it holds at least a given share of the template's distinct words.
Comparing every block would be slow, so words are put in one global order, rare ones first by their
frequency in all documents. A block that misses none but the allowed few of a template's words must
hold one of the template's first words in that order (its prefix). Only around prefix words are blocks
compared. A template whose words must stand in order has one possible block there, placed by the
word's position in the template; for any other, all blocks that hold the prefix word count, as the
words may stand in any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import LETTERS, Lookup, Words, words_of


class Template(NamedTuple):
    """Text of a notice; share: of its distinct words that a block must hold, 1 for all of them in order."""

    label: str
    text: str
    share: float = 0.8


#: Names of licenses, to be found word for word.
PHRASES = (
    Template("mit", "mit license", 1),
    Template("apache", "apache license", 1),
    Template("gpl", "general public license", 1),
)
#: First sentences of common notices.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by", "licensed under cc by 4 0", 1),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", 1),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("reserved", "all rights reserved", 1),
)


def _hashes(text: str) -> np.ndarray:
    return next(words_of(pa.array([text]), LETTERS))[2].hashes


def word_frequencies(docs: DataFrame, templates: tuple[Template, ...]) -> dict[int, int]:
    """How often each word of the templates, by its hash, occurs in all documents."""
    lookup = Lookup(np.concatenate([_hashes(t.text) for t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(lookup.wanted), np.int64)
        for batch in batches:
            for _, _, words in words_of(batch["text"], LETTERS):
                found = lookup.index(words.hashes[lookup.positions(words.hashes)])
                total += np.bincount(found, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(lookup.wanted.view(np.int64)), pa.array(total)], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(np.int64(r["word"]).view(np.uint64)): r["n"] for r in counts}


class _Pattern:
    """A template with its words as hashes, and the prefix that any matching block shares."""

    def __init__(self, template: Template, frequencies: dict[int, int]):
        self.label, self.in_order = template.label, template.share >= 1
        self.words = _hashes(template.text)
        self.distinct = np.unique(self.words)
        self.least = math.ceil(template.share * len(self.distinct) - 1e-9)
        rare_first = sorted(self.distinct.tolist(), key=lambda w: (frequencies.get(w, 0), w))
        self.prefix = np.array(rare_first[: len(rare_first) - self.least + 1], np.uint64)

    def starts(self, words: Words, doc_of: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all matching blocks, in rising order, and the share of the template's words in each.

        hits: where any prefix word stands, in rising order.
        """
        return self._same(words, doc_of, hits) if self.in_order else self._similar(words, doc_of, hits)

    def _same(self, words: Words, doc_of: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Blocks that hold the template word for word."""
        word, place = self.prefix[0], int(np.flatnonzero(self.words == self.prefix[0])[0])
        at = hits[words.hashes[hits] == word]
        first, doc = at - place, doc_of[at]
        first = first[(first >= words.doc[doc]) & (first + len(self.words) <= words.doc[doc + 1])]
        first = first[(words.hashes[first[:, None] + np.arange(len(self.words))] == self.words).all(axis=1)]
        return first, np.ones(len(first))

    def _similar(self, words: Words, doc_of: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Blocks of the template's length, or up to the text's end, that hold enough of its words in any order."""
        size = len(self.words)
        own = hits[np.isin(words.hashes[hits], self.prefix)]
        if not len(own):
            return own, np.empty(0)
        in_reach = np.zeros(len(words.hashes) + 2 * size, bool)
        in_reach[own[:, None] + np.arange(1, 2 * size)] = True
        near = np.flatnonzero(in_reach[size:-size])
        hashes = words.hashes[near]
        change = np.zeros(len(words.hashes) + 1, np.int64)
        for word in self.distinct:
            at = near[hashes == word]
            # a word is in all blocks that start from size - 1 words before it up to itself; those that
            # also hold its previous place have counted it there
            first = np.maximum(at - size + 1, words.doc[doc_of[at]])
            first[1:] = np.maximum(first[1:], at[:-1] + 1)
            change[first] += 1
            change[at + 1] -= 1
        held = np.cumsum(change)
        first = np.flatnonzero(held >= self.least)
        return first, held[first] / len(self.distinct)

    def places(self, doc_of: np.ndarray, starts: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Of matching blocks that overlap only the fullest, from left to right."""
        if self.in_order:
            return starts
        apart = starts + doc_of[starts] * len(self.words)  # blocks of different texts never overlap
        found, i = [], 0
        while i < len(starts):
            stop = np.searchsorted(apart, apart[i] + len(self.words))
            found.append(i + int(np.argmax(shares[i:stop])))
            i = np.searchsorted(apart, apart[found[-1]] + len(self.words))
        return starts[np.array(found, np.int64)]


def scan_licenses(
    docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES
) -> DataFrame:
    """License phrases and notices of every document.

    docs: doc_id, text; other columns are ignored. Words are runs of ASCII letters and digits or
    non-ASCII characters, A-Z lower-cased. Returns per row of docs: doc_id, n_words, n_base (places of
    phrases), first_word and last_word (smallest and largest start of such a place, from 0),
    base_labels (of phrases), labels (of notices too; both distinct, sorted, joined by commas) and score:
    the largest share of a template's words in one block, 0 without a match. A null or empty text has
    no words, no places and empty labels.
    """
    frequencies = word_frequencies(docs, phrases + notices)
    columns = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(_Pattern(t, frequencies), t in phrases) for t in (*phrases, *notices)]
        lookup = Lookup(np.concatenate([p.prefix for p, _ in patterns]))
        for batch in batches:
            n = batch.num_rows
            n_words, n_base, score = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            base, labels = [set() for _ in range(n)], [set() for _ in range(n)]
            for row, stop, words in words_of(batch["text"], LETTERS):
                n_words[row:stop] = np.diff(words.doc)
                hits = lookup.positions(words.hashes)
                if not len(hits):
                    continue
                doc_of = words.doc_of_word()
                for pattern, is_base in patterns:
                    starts, shares = pattern.starts(words, doc_of, hits)
                    docs_hit = doc_of[starts]
                    np.maximum.at(score, docs_hit + row, shares)
                    for d in np.unique(docs_hit):
                        labels[d + row].add(pattern.label)
                        if is_base:
                            base[d + row].add(pattern.label)
                    if is_base:
                        places = pattern.places(doc_of, starts, shares)
                        docs_hit = doc_of[places]
                        np.add.at(n_base, docs_hit + row, 1)
                        np.minimum.at(first, docs_hit + row, places - words.doc[docs_hit])
                        np.maximum.at(last, docs_hit + row, places - words.doc[docs_hit])
            none = n_base == 0
            joined = [pa.array([",".join(sorted(x)) for x in sets], pa.string()) for sets in (base, labels)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words), pa.array(n_base), pa.array(first, mask=none), pa.array(last, mask=none), *joined, pa.array(score)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, columns)
