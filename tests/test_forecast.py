"""Series statistics and forecasts on a fixed fourteen-day series, noise off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillsight.operators import forecast as fc

AS_OF = dt.date(2024, 4, 28)
VALUES = [4, 6, 5, 7, 9, 12, 8, 5, 7, 6, 9, 11, 14, 10]


def series(spark, values, start=dt.date(2024, 4, 15), key=None):
    rows = [(start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    if key is None:
        return spark.createDataFrame(rows, "day date, sales_count long")
    return spark.createDataFrame([(key, d, v) for d, v in rows], "product_id long, day date, sales_count long")


@pytest.fixture(scope="module")
def s(spark):
    return series(spark, VALUES)


def test_stats(s):
    r = fc.series_stats(s).first()
    assert round(r.slope, 6) == 0.441758 and round(r.intercept, 6) == 5.2
    assert round(r.mean, 6) == 8.071429 and round(r.cv, 6) == 0.348744
    assert round(fc.growth_rate(s).first().g, 6) == 0.215686


def test_weekday_index(s):
    got = [round(r.seasonal_index, 6) for r in fc.weekday_index(s).orderBy("weekday").collect()]
    assert got == [1.115044, 0.557522, 0.805310, 0.681416, 0.991150, 1.238938, 1.610619]


def test_sales_forecast_reference_alignment(s):
    got = [r.forecast for r in fc.sales_forecast(s, AS_OF).orderBy("h").collect()]
    assert got == [10, 5, 8, 7, 10, 14, 19, 13, 7, 11, 9, 14, 18, 24, 17, 9, 13, 6, 13, 14, 26, 24, 16, 16, 9,
                   18, 20, 40, 34, 22]


def test_sales_forecast_calendar_alignment(s):
    got = [r.forecast for r in fc.sales_forecast(s, AS_OF, align="calendar").orderBy("h").collect()]
    assert got == [5, 7, 7, 10, 13, 18, 13, 7, 10, 9, 13, 17, 23, 17, 9, 13, 6, 13, 13, 25, 23, 16, 16, 8, 18,
                   19, 39, 34, 22, 23]


def test_linear_forecast(s):
    got = [round(r.forecast, 6) for r in fc.linear_forecast(s).orderBy("h").collect()][:3]
    assert got == [11.384615, 11.826374, 12.268132]


def test_positional_seasonality(s):
    got = [round(r.seasonal_index, 6) for r in fc.positional_seasonality(s).where("period = 7").orderBy("slot").collect()]
    assert got == [0.557522, 0.805310, 0.681416, 0.991150, 1.238938, 1.610619, 1.115044]


def test_recursive_forecast(s):
    got = [r.forecast for r in fc.recursive_forecast(s, AS_OF).orderBy("h").collect()]
    assert got == [6, 5, 2, 3, 4, 9, 15, 16, 16, 8, 11, 15, 38, 67, 71, 78, 58, 66, 92, 162, 191, 112, 98, 74, 85,
                   119, 211, 249, 146, 128]


def test_empty_series(spark, s):
    e = s.where(F.lit(False))
    p = fc.sales_patterns(e).first()
    assert (p.average_daily_sales, p.trend, p.volatility, p.growth_rate) == (0.0, 0.0, 0.0, 0.0)
    assert p.weekly_pattern == {} and p.monthly_pattern == {}
    assert [r.forecast for r in fc.sales_forecast(e, AS_OF).collect()] == [1] * 30
    assert fc.recursive_forecast(e, AS_OF).count() == 0
    assert fc.weekday_index(e).count() == 0


def test_one_value(spark):
    one = series(spark, [5])
    r = fc.series_stats(one).first()
    assert (r.slope, r.intercept, r.cv) == (0.0, 0.0, 0.1)
    assert [x.forecast for x in fc.linear_forecast(one).collect()] == [0.0] * 30
    assert [x.forecast for x in fc.sales_forecast(one, AS_OF).collect()] == [5] * 30
    assert [x.forecast for x in fc.recursive_forecast(one, AS_OF).collect()] == [5.0] * 30


def test_short_series_guards(spark):
    six, seven = series(spark, VALUES[:6]), series(spark, VALUES[:7])
    assert len({r.forecast for r in fc.recursive_forecast(six, AS_OF).collect()}) == 1
    assert len({r.forecast for r in fc.recursive_forecast(seven, AS_OF).collect()}) > 1
    assert fc.trend_indicators(seven).first().exponential_trend == 0.0
    assert fc.trend_indicators(series(spark, VALUES[:8])).first().exponential_trend != 0.0
    assert fc.growth_rate(series(spark, VALUES[:13])).first().g == 0.0
    assert fc.positional_seasonality(six).count() == 0


def test_keyed_forecast_equals_separate_forecasts(spark):
    a = series(spark, VALUES, key=1)
    b = series(spark, [3, 0, 2, 8, 1, 1, 4, 9, 2], key=2)
    keys = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    keyed = fc.sales_forecast(a.unionByName(b), AS_OF, by=("product_id",), keys=keys)
    got = {(r.product_id, r.h): r.forecast for r in keyed.collect()}
    for key, frame in ((1, a), (2, b)):
        alone = fc.sales_forecast(frame.drop("product_id"), AS_OF).collect()
        assert all(got[(key, r.h)] == r.forecast for r in alone)
    assert all(got[(3, h)] == 1 for h in range(1, 31))


def test_seeded_noise_is_stable_and_bounded(spark, s):
    first = [r.forecast for r in fc.sales_forecast(s, AS_OF, seed=7).orderBy("h").collect()]
    again = [r.forecast for r in fc.sales_forecast(s.repartition(5), AS_OF, seed=7).orderBy("h").collect()]
    assert first == again
    plain = fc.pattern_frame(s).first()
    base = [r.forecast for r in fc.sales_forecast(s, AS_OF).orderBy("h").collect()]
    for noisy, clean in zip(first, base):
        assert abs(noisy - clean) <= max(1, round(clean * plain.cv / 20) + 1)


def test_seeded_recursive_forecast(spark, s):
    plain = [r.forecast for r in fc.recursive_forecast(s, AS_OF).orderBy("h").collect()]
    noisy = [r.forecast for r in fc.recursive_forecast(s, AS_OF, seed=3).orderBy("h").collect()]
    again = [r.forecast for r in fc.recursive_forecast(s.repartition(4), AS_OF, seed=3).orderBy("h").collect()]
    assert noisy == again and noisy != plain and len(noisy) == 30 and min(noisy) >= 0
    short = series(spark, [4, 6, 5])
    values = [r.forecast for r in fc.recursive_forecast(short, AS_OF, seed=3).collect()]
    assert all(round(5 * 0.7) <= v <= round(5 * 1.3) for v in values) and len(set(values)) > 1
