"""Each pipeline stage on small made-up documents with repeated rows, missing values and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, taken int, row int"


@pytest.fixture(scope="module")
def stages():
    return [stage for _, stage in corpus_pipeline.STAGES]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('stone moon river light harbour window'.split())}{rng.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(3, 20)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, "web" if i else None, len(t or ""), "x", 7, 1) for i, t in rows], SCHEMA)


def texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_repeated_rows_and_missing_ids(spark, root, stages):
    good, judge, cut, leaks, mix = stages
    a, b, c, leak = prose(1, 80), prose(2, 90), prose(4, 70), f"{prose(5, 40)} {prose(3, 20)}"
    near = a.replace(a.split()[-1], "changed")
    docs = table(spark, [(1, a), (1, a), (2, near), (3, b), (None, c), (4, None), (5, ""), (6, leak)])
    kept = good(spark, docs, root)
    assert kept.columns == docs.columns
    assert texts(kept) == sorted([(1, a), (1, a), (2, near), (3, b), (None, c), (6, leak)], key=str)
    one = judge(spark, kept, root)
    assert texts(one) == sorted([(1, a), (3, b), (None, c), (6, leak)], key=str)
    clean = leaks(spark, one, root)
    assert texts(clean) == sorted([(1, a), (3, b), (None, c)], key=str)
    mixed = mix(spark, docs, root)
    assert mixed.columns == [*[x for x in docs.columns if x != "taken"], "taken"]
    assert len(texts(mixed)) <= 6 and mixed.where("taken > 2 * 90").isEmpty()


def test_documents_without_ids_are_compared(spark, root, stages):
    _, judge, _, leaks, _ = stages
    a, b, c = prose(1, 80), prose(2, 90), prose(4, 70)
    near = lambda t: t.replace(t.split()[-1], "changed")
    one = judge(spark, table(spark, [(None, a), (None, near(a)), (None, b), (9, near(b)), (8, c), (7, near(c)), (None, None)]), root)
    assert one.columns == SCHEMA.replace(",", "").split()[::2]
    kept = texts(one)
    assert len(kept) == 4 and {(9, near(b)), (7, near(c)), (None, None)} < set(kept) and {(None, a), (None, near(a))} & set(kept)
    leak = f"{prose(5, 40)} {prose(3, 20)}"
    assert texts(leaks(spark, table(spark, [(None, leak), (None, a), (1, leak), (1, b)]), root)) == sorted([(None, a), (1, b)], key=str)


def test_passages_are_cut_from_every_row(spark, root, stages):
    passage = prose(9, 40)
    rows = [(1, f"{prose(10, 30)} {passage}"), (1, f"{passage}\n{prose(11, 5)}"), (2, "as  it\nis"), (None, None)]
    cut = stages[2](spark, table(spark, rows), root)
    assert cut.columns == SCHEMA.replace(",", "").split()[::2]
    assert texts(cut) == sorted([(1, prose(10, 30)), (1, prose(11, 5)), (2, "as  it\nis"), (None, None)], key=str)


def test_empty_tables(spark, root, stages):
    for stage in stages:
        assert stage(spark, table(spark, [(1, "x")]).limit(0), root).count() == 0
