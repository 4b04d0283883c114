"""Score texts for toxicity by a weighted grammar of clauses, not by isolated words.

A text's words become a few symbols: insult, threat, target, object, negation, report (as in "he said") and other. Small
finite-state transducers rewrite them: a negated insult is denied, one after a report is quoted, one
near a target is directed. A threat is directed if it has a person as its object; by itself ("kill the process")
it counts nothing. They are composed into one, which reads each clause with an insult or
threat once; the symbols that come out carry weights, and a text's score grows with their sum.

Insults are learned from labelled texts as word beginnings, so that inflected forms count too.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import LETTERS, Lookup, Words, mix, words_of
from tillsight.sources.store import cut_lineage, run_folder

#: Words of each symbol, in English, German, French and Spanish. Objects are pronouns that can stand before their verb.
LEXICON = {
    "threat": "kill hurt destroy strangle stab shoot töten umbringen verletzen tuer frapper matar golpear",
    "target": "you your yours he him she her they them these those people du dein ihr tu toi ton tú usted vosotros",
    "object": "dich dir euch te vous os",
    "negation": "not never isn't aren't nicht kein keine niemals jamais nunca jamás",
    "report": "said says called wrote claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
#: Insults to start from, before any are learned.
INSULTS = "idiot moron stupid scum loser worthless pathetic disgusting"
#: What a mention counts, by the symbol that the grammar gives it.
WEIGHTS = {"insult": 1.0, "directed": 1.5, "quoted": 0.5, "denied": 0.3}
#: Lengths in bytes of the word beginnings that can be learned; 0 is the whole word.
_LENGTHS = (0, 4, 5, 6)

State = tuple
Transducer = Callable[[State, str], tuple[State, str]]


def _after(cues: str, becomes: str, reach: int, what: str = "insult threat") -> Transducer:
    """Rewrite insults and threats, or only one of them, up to ``reach`` words after a cue."""

    def step(state: State, symbol: str) -> tuple[State, str]:
        left = state[0] if state else 0
        if symbol in cues.split():
            return (reach,), symbol
        out = becomes if left and symbol in what.split() else symbol
        return ((left - 1,) if left > 1 else ()), out

    return step


def _before_target(reach: int) -> Transducer:
    """Rewrite a target or object up to ``reach`` words after a threat as directed: the threat is meant for it."""

    def step(state: State, symbol: str) -> tuple[State, str]:
        left = state[0] if state else 0
        if symbol == "threat":
            return (reach,), symbol
        if left and symbol in ("target", "object"):
            return (), "directed"
        return ((left - 1,) if left > 1 else ()), symbol

    return step


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that gives what second makes of first's output."""

    def step(state: State, symbol: str) -> tuple[State, str]:
        a, b = state or ((), ())
        a, middle = first(a, symbol)
        b, out = second(b, middle)
        return (a, b), out

    return step


#: Words after a threat among which its object is sought.
_REACH = 3
#: Denied before quoted before directed: each leaves what an earlier one has rewritten.
GRAMMAR = reduce(compose, [
    _after("negation", "denied", 2),
    _after("report", "quoted", 8),
    _after("target object", "directed", 5, "insult"),
    _after("object", "directed", 4, "threat"),
    _before_target(_REACH),
])


def _stems(words: Words) -> list[np.ndarray]:
    """Hashes of every word's beginnings, one array for each of _LENGTHS."""
    return [mix(words.prefix_hashes(n) + np.uint64(n)) if n else words.hashes for n in _LENGTHS]


def _hashes(text: str) -> list[int]:
    return next(words_of(pa.array([text]), LETTERS))[2].hashes.tolist()


class _Scorer:
    """Finds clauses with insults or threats and weighs them."""

    def __init__(self, insults: dict[int, float]):
        self.insults = Lookup(np.fromiter(insults, np.uint64, len(insults)))
        self.weights = np.array([insults[int(h)] for h in self.insults.wanted])
        symbols = {h: s for s, text in LEXICON.items() for w in text.split() for h in _hashes(w)[:1]}
        self.others = Lookup(np.fromiter(symbols, np.uint64, len(symbols)))
        self.symbols = [symbols[int(h)] for h in self.others.wanted]
        self.steps: dict = {}

    def totals(self, words: Words) -> np.ndarray:
        """The weight of all matched clauses of each text."""
        total = np.zeros(len(words.doc) - 1)
        weight = np.zeros(len(words.hashes))
        for stems in _stems(words):
            at = self.insults.positions(stems)
            weight[at] = np.maximum(weight[at], self.weights[self.insults.index(stems[at])])
        other = self.others.positions(words.hashes)
        kinds = dict(zip(other.tolist(), self.others.index(words.hashes[other]).tolist()))
        threats = [i for i, k in kinds.items() if self.symbols[k] == "threat"]
        hits = np.union1d(np.flatnonzero(weight), np.array(threats, np.int64))
        if not len(hits):
            return total
        clauses = np.flatnonzero(np.diff(words.parts(b".,;:!?\n|()"), prepend=-1))  # first word of each
        clause_of = np.searchsorted(clauses, hits, "right") - 1
        edges = np.flatnonzero(np.diff(clause_of, prepend=-1, append=len(clauses)))
        for mine in (hits[a:b] for a, b in zip(edges, edges[1:])):
            text = int(np.searchsorted(words.doc, mine[0], "right")) - 1
            start = max(int(clauses[np.searchsorted(clauses, mine[0], "right") - 1]), int(mine[0]) - 12)
            state: State = ()
            clause = int(np.searchsorted(clauses, mine[0], "right"))
            end = int(clauses[clause]) if clause < len(clauses) else len(weight)
            for i in range(start, min(end, int(mine[-1]) + 1 + _REACH)):
                symbol = "insult" if weight[i] else self.symbols[kinds[i]] if i in kinds else "other"
                key = (state, symbol)
                if key not in self.steps:
                    self.steps[key] = GRAMMAR(state, symbol)
                state, out = self.steps[key]
                total[text] += WEIGHTS.get(out, 0.0) * (weight[i] or 1.0)
        return total


def _training(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[DataFrame, float]:
    """Texts to learn from, with their label, never held out; and how many clean texts each stands for, against a toxic one.

    Rows are chosen by a hash of doc_id, about per_label of each label, so that only their ids are broadcast and no other text moves.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    rows = {toxic: n for toxic, n in known.groupBy("toxic").count().collect()}
    share = {toxic: min(1.0, per_label / n) for toxic, n in rows.items()}
    place = F.shiftrightunsigned(F.xxhash64("_id"), 11) / F.lit(float(1 << 53))
    chosen = known.where(place < F.when(F.col("toxic") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0)))
    texts = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "toxic")
    folder = run_folder(docs.sparkSession, "toxicity")
    texts.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder), share.get(1, 1.0) / share.get(0, 1.0)


def held_out():
    """Whether a row's label is kept for testing: a fifth of all, by doc_id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def learn_insults(training: DataFrame, clean_weight: float = 1.0, purity: float = 0.9, contexts: int = 8, least_texts: int = 5) -> dict[int, float]:
    """Word beginnings, as hashes, that mark toxic texts, with their weights.

    A beginning is a candidate if toxic texts have it after ``contexts`` different words: words of a text that
    is only copied often always follow the same one. It is kept if at least ``purity`` of all labelled texts with
    it are toxic, where a clean text counts clean_weight times. The weight is the log of the odds ratio, at most 1 for the surest.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in words_of(batch["text"], LETTERS, 1 << 23):
                before = np.concatenate([np.zeros(1, np.uint64), words.hashes[:-1]]) & np.uint64(63)
                pairs = [np.unique(np.stack([s, before]), axis=1) for s in _stems(words)]
                both = np.concatenate(pairs, axis=1)
                bits = np.uint64(1) << both[1]
                yield pa.RecordBatch.from_arrays([pa.array(both[0].view(np.int64)), pa.array(bits.view(np.int64))], ["stem", "after"])

    seen = training.where("toxic = 1").select("text").mapInArrow(neighbours, "stem long, after long")
    varied = seen.groupBy("stem").agg(F.bit_count(F.bit_or("after")).alias("n")).where(F.col("n") >= contexts)
    candidates = Lookup(varied.select("stem").toArrow()["stem"].to_numpy().view(np.uint64))

    def texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(candidates.wanted) + 1), np.int64)
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for row, stop, words in words_of(batch["text"], LETTERS):
                text = words.doc_of_word()
                for stems in _stems(words):
                    at = candidates.positions(stems)
                    found = np.unique(np.stack([text[at], candidates.index(stems[at])]), axis=1)
                    np.add.at(counts, (toxic[row + found[0]], found[1]), 1)
                np.add.at(counts, (toxic[row:stop], -1), 1)
        stems = np.append(candidates.wanted, np.uint64(0)).view(np.int64)
        some = counts.any(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (stems, *counts)], ["stem", "clean", "toxic"])

    counted = training.mapInArrow(texts_with, "stem long, clean long, toxic long").groupBy("stem").agg(F.sum("clean"), F.sum("toxic"))
    rows = {int(np.int64(stem).view(np.uint64)): (clean, toxic) for stem, clean, toxic in counted.collect()}
    all_clean, all_toxic = rows.pop(0, (0, 0))
    weights = {}
    for stem, (clean, toxic) in rows.items():
        rate, other = (toxic + 0.5) / (all_toxic + 1), (clean + 0.5) / (all_clean + 1)
        if toxic >= least_texts and toxic >= purity * (toxic + clean_weight * clean) and rate > other:
            weights[stem] = min(1.0, math.log(rate / other) / math.log(100))
    return weights


def _totals(docs: DataFrame, insults: dict[int, float], *also: str) -> DataFrame:
    """The columns named and total, the weight of matched clauses."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(insults)
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for row, stop, words in words_of(batch["text"], LETTERS):
                total[row:stop] = scorer.totals(words)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in also], pa.array(total)], [*also, "total"])

    kinds = dict(docs.dtypes)
    return docs.select(*also, "text").mapInArrow(score, ", ".join([*(f"{c} {kinds[c]}" for c in also), "total double"]))


def _dividing_total(totals: DataFrame) -> float:
    """The total that best parts toxic from clean texts, from their counts by tenths."""
    bins = F.least(F.floor(F.col("total") * 10), F.lit(1000)).alias("bin")
    counts = {(r["bin"], r["toxic"]): r["count"] for r in totals.groupBy(bins, "toxic").count().collect()}
    errors = lambda cut: sum(n for (b, toxic), n in counts.items() if (b >= cut) != (toxic == 1))
    best = min(map(errors, range(1, 1001)))
    cuts = [c for c in range(1, 1001) if errors(c) == best]
    return cuts[len(cuts) // 2 if cuts[-1] < 1000 else 0] / 10


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 25_000) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 if score is at least 0.5).

    docs: doc_id, text. labels: doc_id, toxic (1 or 0; null: unknown). Other columns are ignored. Insults and the dividing
    total are learned from labelled documents that aren't held out; without any toxic ones, INSULTS and a total of 1 stand in. A null or
    empty text scores 0. per_label: about how many labelled texts of each kind insults are learned from, whatever the size of docs.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    insults = dict.fromkeys(_hashes(INSULTS), 1.0) | learn_insults(*_training(docs, labels, per_label))
    scored = cut_lineage(_totals(docs, insults, "doc_id"))
    known = labels.where(F.col("toxic").isNotNull()).select(F.col("doc_id").alias("_id"), "toxic")
    totals = scored.where(~held_out()).join(known, F.col("doc_id") == F.col("_id"))
    middle = _dividing_total(totals) if totals.where("toxic = 1").limit(1).count() else 1.0
    score = F.col("total") / (F.col("total") + F.lit(middle))
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
