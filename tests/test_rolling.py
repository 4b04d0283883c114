"""Figures and forecasts for many dates at once equal those made one date at a time."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillsight.operators import forecast as fc
from tillsight.operators import rolling, sales
from tillsight.sources.tables import load_tables

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def headers(spark, data_dir):
    """The last half year of a small shop, so that one forecast per day stays quick."""
    t = load_tables(spark, f"{data_dir}/sf0.001")
    return t.sales_in_days(dt.date(2024, 1, 20), None).persist()


@pytest.fixture(scope="module")
def daily(headers):
    return sales.daily_counts(headers).persist()


def test_each_day_equals_a_run_on_that_day(headers, daily):
    rows = {r.day: r for r in rolling.day_figures(daily).collect()}
    counts = {r.day: (r.sales_count, r.revenue) for r in daily.collect()}
    assert set(rows) == set(counts)
    for day, row in rows.items():
        before = [counts[d] for d in (day - k * DAY for k in range(1, 31)) if d in counts]
        assert (row.today_sales, row.today_revenue) == counts[day]
        assert (row.sales_30, row.revenue_30) == (sum(c for c, _ in before), sum(r for _, r in before))
    for day in sorted(rows)[::40]:
        alone = fc.sales_forecast(sales.daily_history(headers, day, 90), day, 1).first()
        assert (alone.day, alone.forecast) == (day + DAY, rows[day].next_forecast)


def test_backtest_equals_one_forecast_per_day(headers, daily):
    today = dt.date(2024, 5, 25)
    got = {(r.method, r.h): (r.origins, r.mean_absolute_error) for r in rolling.forecast_backtest(daily, today).collect()}
    counts = {r.day: r.sales_count for r in daily.collect() if r.day < today}
    first = min(counts)
    errors = defaultdict(list)
    for day in (d for d in counts if d >= first + 90 * DAY and d <= today - 31 * DAY):
        series = sales.daily_history(headers, day, 90)
        made = {"seasonal": fc.sales_forecast(series, day), "linear": fc.linear_forecast(series), "recursive": fc.recursive_forecast(series, day)}
        for method, df in made.items():
            for r in df.select("h", F.col("forecast").cast("double").alias("f")).collect():
                errors[method, r.h].append(abs(r.f - counts.get(day + r.h * DAY, 0)))
    assert errors and set(got) == set(errors)
    for key, values in errors.items():
        assert got[key] == (len(values), pytest.approx(sum(values) / len(values)))


def test_backtest_without_enough_history(daily):
    assert rolling.forecast_backtest(daily, dt.date(2024, 3, 1)).count() == 0
