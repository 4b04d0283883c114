"""Queries without reference SQL, checked against plain-Python versions at sf0.01.

The daily series are small (one value per day of a 90-day window), so the
test computes them with Spark, brings them to the test and recomputes every
statistic and forecast step by step.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from fractions import Fraction

import duckdb
import pandas as pd
import pytest

from tillsight.plans import jobs

AS_OF = dt.date(2024, 6, 30)


def half_up(x) -> int:
    """Exact half-up rounding of a non-negative rational."""
    return math.floor(Fraction(x) + Fraction(1, 2))


def fit(values: list[int], days: list[dt.date]):
    """Pattern of a series in exact rational arithmetic (cv as a float)."""
    n = len(values)
    ys = [Fraction(v) for v in values]
    m = sum(ys) / n if n else Fraction(0)
    if n >= 2:
        mx = Fraction(n - 1, 2)
        sxx = sum((x - mx) ** 2 for x in range(n))
        slope = sum((x - mx) * (y - m) for x, y in zip(range(n), ys)) / sxx
        intercept = m - slope * mx
    else:
        slope = intercept = Fraction(0)
    cv = (math.sqrt(float(sum((y - m) ** 2 for y in ys) / n)) / float(m)) if n >= 2 and m > 0 else 0.1
    f7 = sum(ys[:7]) / min(7, n) if n else Fraction(0)
    l7 = sum(ys[-7:]) / min(7, n) if n else Fraction(0)
    g = (l7 - f7) / f7 if n >= 14 and f7 > 0 else Fraction(0)
    wk, mo = defaultdict(list), defaultdict(list)
    for d, y in zip(days, ys):
        wk[(d.weekday() + 1) % 7 + 1].append(y)
        mo[d.day].append(y)
    weekly = {k: (sum(v) / len(v)) / m if m > 0 else Fraction(1) for k, v in wk.items()}
    monthly = {k: (sum(v) / len(v)) / m if m > 0 else Fraction(1) for k, v in mo.items()}
    return dict(n=n, m=m, slope=slope, intercept=intercept, cv=cv, g=g, weekly=weekly, monthly=monthly)


def seasonal_value(p, as_of: dt.date, h: int) -> Fraction:
    w, j = (as_of.weekday() + 1) % 7, as_of.day
    base = p["m"] * (1 + p["g"] * Fraction(h, 30)) if abs(p["g"]) > Fraction(5, 100) else p["m"]
    dw, dm = (w + h - 1) % 7 + 1, (j + h - 1) % 31 + 1
    return (base + p["slope"] * h) * p["weekly"].get(dw, Fraction(1)) * p["monthly"].get(dm, Fraction(1))


def seasonal_forecast(p, as_of: dt.date, horizon: int = 30) -> list[int]:
    if p["n"] == 0:
        return [1] * horizon
    return [half_up(max(Fraction(0), seasonal_value(p, as_of, h))) for h in range(1, horizon + 1)]


def recursive(values: list[int], p, as_of: dt.date, horizon: int = 30) -> list[float]:
    n = len(values)
    if n == 0:
        return []
    if n < 7:
        return [float(half_up(p["m"]))] * horizon
    p7, p30 = defaultdict(list), defaultdict(list)
    for x, y in enumerate(values):
        p7[x % 7].append(Fraction(y))
        p30[x % 30].append(Fraction(y))
    s7 = {k: (sum(v) / len(v)) / p["m"] for k, v in p7.items()}
    s30 = {k: (sum(v) / len(v)) / p["m"] for k, v in p30.items()}
    w, j = (as_of.weekday() + 1) % 7, as_of.day
    level, out = Fraction(values[-1]), []
    for h in range(1, horizon + 1):
        level = max(Fraction(0), (level + p["slope"] * h) * s7.get((w + h - 1) % 7, 1) * s30.get((j + h - 1) % 30, 1))
        out.append(float(half_up(level)))
    return out


@pytest.fixture(scope="module")
def root(sf001):
    return sf001


@pytest.fixture(scope="module")
def series(spark, root):
    rows = jobs.daily_history(spark, root).orderBy("day").collect()
    return [int(r.sales_count) for r in rows], [r.day for r in rows]


def test_sales_forecast_matches_python(spark, root, series):
    values, days = series
    want = seasonal_forecast(fit(values, days), AS_OF)
    got = [r.forecast for r in jobs.sales_forecast(spark, root).orderBy("h").collect()]
    assert got == want


def test_sales_patterns_match_python(spark, root, series):
    values, days = series
    p = fit(values, days)
    got = jobs.sales_patterns(spark, root).first()
    assert got.average_daily_sales == pytest.approx(float(p["m"]))
    assert got.trend == pytest.approx(float(p["slope"]))
    assert got.volatility == pytest.approx(p["cv"])
    assert got.growth_rate == pytest.approx(float(p["g"]))
    assert {k: round(v, 9) for k, v in got.weekly_pattern.items()} == {k: round(float(v), 9) for k, v in p["weekly"].items()}
    assert {k: round(v, 9) for k, v in got.monthly_pattern.items()} == {k: round(float(v), 9) for k, v in p["monthly"].items()}


def test_recursive_forecast_matches_python(spark, root, series):
    values, days = series
    want = recursive(values, fit(values, days), AS_OF)
    got = [r.forecast for r in jobs.recursive_forecast(spark, root).orderBy("h").collect()]
    assert len(got) == 30
    assert got == want


def test_timeline_matches_history_and_forecast(spark, root, series):
    values, days = series
    rows = jobs.sales_forecast_timeline(spark, root).orderBy("day").collect()
    assert len(rows) == 60 and all(r.day != AS_OF for r in rows)
    counts = dict(zip(days, values))
    for r in rows[:30]:
        assert r.historical == int(counts.get(r.day, 0)) and r.forecast is None
    assert [r.forecast for r in rows[30:]] == seasonal_forecast(fit(values, days), AS_OF)


def test_seeded_forecast_within_band(spark, root, series):
    values, days = series
    p = fit(values, days)
    got = [r.forecast for r in jobs.seeded_sales_forecast(spark, root).orderBy("h").collect()]
    again = [r.forecast for r in jobs.seeded_sales_forecast(spark, root).orderBy("h").collect()]
    assert got == again
    for h, value in enumerate(got, start=1):
        pv = float(seasonal_value(p, AS_OF, h))
        lo, hi = round(max(0.0, pv - abs(pv) * p["cv"] / 20)), round(max(0.0, pv + abs(pv) * p["cv"] / 20) + 0.5)
        assert lo - 1 <= value <= hi


def _frame(root, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')").df()


def test_product_forecast_matches_python(spark, root):
    headers, items, inventory = _frame(root, "sale_headers"), _frame(root, "sale_items"), _frame(root, "inventory")
    window = headers[(headers.sale_date >= pd.Timestamp("2024-04-01")) & (headers.sale_date < pd.Timestamp("2024-07-01"))]
    lines = items.merge(window[["sale_id", "sale_date"]], on="sale_id")
    lines["day"] = lines.sale_date.dt.date
    per = lines.groupby(["product_id", "day"]).sale_id.nunique().reset_index()
    got = defaultdict(dict)
    for r in jobs.product_sales_forecast(spark, root).collect():
        got[r.product_id][r.h] = r.forecast
    assert set(got) == set(inventory.product_id)
    for pid in inventory.product_id:
        s = per[per.product_id == pid].sort_values("day")
        values, days = [int(v) for v in s.sale_id], list(s.day)
        want = seasonal_forecast(fit(values, days), AS_OF)
        assert [got[pid][h] for h in range(1, 31)] == want, pid


def test_cashier_patterns_match_python(spark, root):
    headers = _frame(root, "sale_headers")
    window = headers[(headers.sale_date >= pd.Timestamp("2024-04-01")) & (headers.sale_date < pd.Timestamp("2024-07-01"))].copy()
    window["day"] = window.sale_date.dt.date
    got = {r.user_id: r for r in jobs.cashier_sales_patterns(spark, root).collect()}
    assert set(got) == set(window.user_id)
    for uid, grp in window.groupby("user_id"):
        s = grp.groupby("day").size().sort_index()
        p = fit([int(v) for v in s.values], list(s.index))
        assert got[uid].average_daily_sales == pytest.approx(float(p["m"]))
        assert got[uid].trend == pytest.approx(float(p["slope"]), abs=1e-9)
        assert got[uid].growth_rate == pytest.approx(float(p["g"]), abs=1e-9)
