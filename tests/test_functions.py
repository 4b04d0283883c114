"""Column expressions: form parsing, trimming, matching, formats and dense ids."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tillsight.functions.formats import day_label, money_text
from tillsight.functions.ids import assign_dense_ids
from tillsight.functions.noise import seeded_uniform
from tillsight.functions.numbers import form_int, form_money
from tillsight.functions.text import contains_text, form_trim, like_pattern, matches_pattern, normalise_role


def test_form_numbers(spark):
    cases = [(" 4", 4, "4.00"), ("3abc", 3, "3.00"), ("2.7", 2, "2.70"), (None, 0, "0.00"), ("", 0, "0.00"),
             ("-5x", -5, "-5.00"), ("99999999999", None, None), ("1,234.50", 1, "1.00"), ("12.5", 12, "12.50"),
             (".5", 0, "0.50"), ("+3.995", 3, "4.00"), ("-0.005", 0, "-0.01"), ("abc", 0, "0.00"), ("\t7", 7, "7.00")]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = [(r.i, r.m) for r in df.select(form_int("s").alias("i"), form_money("s").alias("m")).collect()]
    assert got == [(i, m and Decimal(m)) for _, i, m in cases]


def test_form_trim_strips_form_whitespace(spark):
    # Made-up values with control characters at both ends.
    df = spark.createDataFrame([("\x00\t a b \x0b\n\r",), ("  ",), (None,)], "s string")
    assert [r.t for r in df.select(form_trim("s").alias("t")).collect()] == ["a b", "", None]


def test_matching(spark):
    df = spark.createDataFrame([("Sour 100% Mix",), ("a_b\\c",), (None,), ("Café",)], "s string")

    def hits(cond):
        return [r.s for r in df.where(cond).collect()]

    assert hits(matches_pattern("s", "100%")) == ["Sour 100% Mix"]
    assert hits(matches_pattern("s", "o_r")) == ["Sour 100% Mix"]
    assert hits(matches_pattern("s", "\\c")) == ["a_b\\c"]
    assert hits(contains_text("s", "%")) == ["Sour 100% Mix"]
    assert hits(contains_text("s", "cafe")) == []
    assert hits(contains_text("s", "CAFÉ")) == ["Café"]
    assert like_pattern("a\\b") == "%a\\\\b%"


def test_formats_and_roles(spark):
    df = spark.createDataFrame([(Decimal("1234.5"), "Admin"), (Decimal("-12.505"), " Admin"), (Decimal("0.005"), None)],
                               "x decimal(12,3), r string")
    got = [(r.m, r.role) for r in df.select(money_text("x").alias("m"), normalise_role("r").alias("role")).collect()]
    assert got == [("$1,234.50", "Admin"), ("$-12.51", "Cashier"), ("$0.01", "Cashier")]
    label = spark.range(1).select(day_label(F.lit("2024-06-03").cast("date")).alias("l")).first().l
    assert label == "Jun 3"


def test_dense_ids_follow_the_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"), F.lit(1).alias("v"))
    base = spark.createDataFrame([(41,)], "base long")
    out = assign_dense_ids(df, ["k"], base, "new_id", partitions=7).collect()
    pairs = sorted((r.k, r.new_id) for r in out)
    assert [p[1] for p in pairs] == list(range(42, 1042))


def test_seeded_uniform_in_range(spark):
    df = spark.range(0, 500).select(seeded_uniform(7, -50, 50, F.col("id")).alias("u"))
    values = [r.u for r in df.collect()]
    assert min(values) >= -50 and max(values) <= 50 and len(set(values)) > 50
    again = [r.u for r in spark.range(0, 500).repartition(3).orderBy("id").select(seeded_uniform(7, -50, 50, F.col("id")).alias("u")).collect()]
    assert again == values


def test_accent_insensitive_match_on_request(spark):
    df = spark.createDataFrame([("Café",), ("Zoë Park",), ("plain",), (None,)], "s string")
    assert [r.s for r in df.where(contains_text("s", "cafe", ignore_accents=True)).collect()] == ["Café"]
    assert [r.s for r in df.where(contains_text("s", "ZOE", ignore_accents=True)).collect()] == ["Zoë Park"]
    assert df.where(contains_text("s", "cafe")).count() == 0
