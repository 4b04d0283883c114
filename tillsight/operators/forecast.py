"""Series statistics and forecasts of a daily count.

A series is a DataFrame of ``(*by, day, <value>)`` with one row per day that
has a value; ``x`` is the row position in day order (not elapsed days). With
``by=()`` there is one global series; with keys, every statistic and forecast
is computed for all series at once, partitioned by the keys. Series are
aggregated daily counts over a bounded window, so a per-key series has at most
one row per day of that window; the seasonal maps hold at most 7 or 31
entries.

Everything is built from built-in aggregates (``regr_slope``,
``stddev_pop``, conditional ``avg``), ``map_from_entries`` and higher-order
array functions; the recursive forecast is a fold (``aggregate``) over the
horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.noise import seeded_uniform


def half_up(c: Column) -> Column:
    """Round half-up to an integer after snapping to 9 decimals.

    The fitted values are ratios of small integers; a value that is exactly
    a half can come out of double arithmetic a hair below or above it, and the
    snap keeps such float noise from deciding the rounding.
    """
    return F.round(F.round(c, 9), 0)


def _window(by: tuple[str, ...]):
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def _group(df: DataFrame, by: tuple[str, ...], *extra):
    return df.groupBy(*by, *extra)


def indexed(series: DataFrame, by: tuple[str, ...] = (), value: str = "sales_count") -> DataFrame:
    """``(*by, day, y, x, n)``: the value as a double, its position and the series length."""
    base = series.select(*by, "day", F.col(value).cast("double").alias("y"))
    return base.withColumn("x", F.row_number().over(_window(by).orderBy("day")) - 1).withColumn(
        "n", F.count(F.lit(1)).over(_window(by))
    )


def series_stats(
    series: DataFrame, by: tuple[str, ...] = (), value: str = "sales_count", more: dict[str, Column] | None = None
) -> DataFrame:
    """One row per series: ``n, mean, slope, intercept, cv, first7, last7, last_y``.

    Slope and intercept are 0 when n < 2; cv is 0.1 when n < 2 or the mean
    is not positive. A global (``by=()``) empty series still gives one row.
    ``more`` names further aggregates of :func:`indexed` rows for the same pass.
    """
    more = more or {}
    ix = indexed(series, by, value)
    agg = _group(ix, by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("_m"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_icpt"),
        F.stddev_pop("y").alias("_sd"),
        F.avg(F.when(F.col("x") < 7, F.col("y"))).alias("first7"),
        F.avg(F.when(F.col("x") >= F.col("n") - 7, F.col("y"))).alias("last7"),
        F.max_by("y", "x").alias("last_y"),
        *[c.alias(name) for name, c in more.items()],
    )
    n, m = F.col("n"), F.coalesce(F.col("_m"), F.lit(0.0))
    return agg.select(
        *by,
        n,
        m.alias("mean"),
        F.when(n >= 2, F.coalesce(F.col("_slope"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("slope"),
        F.when(n >= 2, F.coalesce(F.col("_icpt"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("intercept"),
        F.when((n >= 2) & (m > 0), F.col("_sd") / m).otherwise(F.lit(0.1)).alias("cv"),
        "first7",
        "last7",
        "last_y",
        *more,
    )


def growth(stats: DataFrame, min_points: int = 14) -> Column:
    """(mean of last 7 - mean of first 7) / mean of first 7, or 0."""
    f7, l7 = F.col("first7"), F.col("last7")
    return F.when((F.col("n") >= min_points) & (f7 > 0), (l7 - f7) / f7).otherwise(F.lit(0.0))


def linear_trend(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Least-squares slope and intercept of y on x."""
    return series_stats(series, by).select(*by, "n", "slope", "intercept")


def volatility(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Coefficient of variation (population standard deviation / mean)."""
    return series_stats(series, by).select(*by, "n", "mean", "cv")


def growth_rate(series: DataFrame, by: tuple[str, ...] = (), min_points: int = 14) -> DataFrame:
    """Relative change between the first and last seven points."""
    stats = series_stats(series, by)
    return stats.select(*by, "n", growth(stats, min_points).alias("g"))


def trend_indicators(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Linear slope and the first-versus-last-week ratio from 8 points on."""
    stats = series_stats(series, by)
    return stats.select(*by, F.col("slope").alias("linear_trend"), growth(stats, 8).alias("exponential_trend"))


def _calendar_index(series: DataFrame, by: tuple[str, ...], part: Column, name: str) -> DataFrame:
    ix = indexed(series, by)
    means = _group(ix, by).agg(F.avg("y").alias("_m"))
    per = _group(ix, by, part.alias(name)).agg(F.avg("y").alias("_v"))
    joined = per.join(means, list(by)) if by else per.crossJoin(means)
    return joined.select(
        *by,
        F.col(name).cast("int").alias(name),
        F.when(F.col("_m") > 0, F.col("_v") / F.col("_m")).otherwise(F.lit(1.0)).alias("seasonal_index"),
    )


def weekday_index(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean on each weekday (1 = Sunday) over the overall mean; seen weekdays only."""
    return _calendar_index(series, by, F.dayofweek("day"), "weekday")


def monthday_index(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean on each day of month over the overall mean; seen days only."""
    return _calendar_index(series, by, F.dayofmonth("day"), "day_of_month")


class _Slots:
    """Seasonal indices by slot (a weekday, say), taken from the aggregate that gives the other statistics."""

    def __init__(self, name: str, slot: Column, values: range):
        self.name, self.slot, self.values = name, slot, values

    def means(self) -> dict[str, Column]:
        return {f"_{self.name}_{v}": F.avg(F.when(self.slot == v, F.col("y"))) for v in self.values}

    def indices(self) -> Column:
        """Map from each slot seen to its mean over the overall mean."""
        m = F.col("mean")
        entries = []
        for v in self.values:
            own = F.col(f"_{self.name}_{v}")
            index = F.when(m > 0, own / m).otherwise(F.lit(1.0))
            entries.append(F.when(own.isNotNull(), F.struct(F.lit(v).alias("k"), index.alias("v"))))
        return F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias(self.name)


def _with_slots(series: DataFrame, by: tuple[str, ...], *slots: _Slots) -> DataFrame:
    """Statistics of each series and a map of indices per kind of slot, from one aggregate."""
    means = {name: c for s in slots for name, c in s.means().items()}
    stats = series_stats(series, by, more=means)
    return stats.select(*[c for c in stats.columns if c not in means], *[s.indices() for s in slots])


def pattern_frame(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Statistics plus ``weekly_pattern`` and ``monthly_pattern`` maps, per series."""
    weekly = _Slots("weekly_pattern", F.dayofweek("day"), range(1, 8))
    monthly = _Slots("monthly_pattern", F.dayofmonth("day"), range(1, 32))
    stats = _with_slots(series, by, weekly, monthly)
    return stats.withColumn("g", growth(stats, 14))


def _calendar(as_of: dt.date | Column) -> tuple[Column, Column, Column]:
    """``as_of`` as a column, its weekday with Sunday as 0, and its day of month."""
    day = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return day, F.dayofweek(day) - 1, F.dayofmonth(day)


def sales_patterns(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The fitted pattern. An empty global series gives zeros and empty maps."""
    pat = pattern_frame(series, by)
    empty = F.col("n") == 0
    return pat.select(
        *by,
        F.col("mean").alias("average_daily_sales"),
        F.col("slope").alias("trend"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("cv")).alias("volatility"),
        F.col("g").alias("growth_rate"),
        "weekly_pattern",
        "monthly_pattern",
    )


def _steps(df: DataFrame, horizon: int) -> DataFrame:
    return df.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))


def sales_forecast(
    series: DataFrame,
    as_of: dt.date | Column,
    horizon: int = 30,
    by: tuple[str, ...] = (),
    align: str = "reference",
    seed: int | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Seasonal trend forecast of the count for ``as_of + 1 .. as_of + horizon``.

    ``base = m (1 + g h / 30)`` when ``|g| > 0.05`` else ``m``;
    ``p = (base + slope h) Wk[dw] Mo[dm]`` with a missing index reading 1.0;
    the forecast is ``round(max(0, p))``, or with a seed
    ``round(max(0, p + p cv u / 1000))`` for a seeded ``u`` in -50..50. An
    empty series forecasts 1 at every step.

    ``align='reference'`` steps the weekday and the day of month on from
    ``as_of`` modulo 7 and 31 (the weekday one day behind its label);
    ``align='calendar'`` uses the forecast day's own weekday and day of month.
    ``keys`` lists every series wanted (for example every product), so a key
    without history still gets its default forecast. ``as_of`` may be a column of
    ``by``, so that series end on different days.
    """
    pat = pattern_frame(series, by)
    if keys is not None:
        pat = keys.select(*by).distinct().join(pat, list(by), "left") if by else pat
    steps = _steps(pat, horizon)
    h = F.col("h")
    today, weekday, monthday = _calendar(as_of)
    day = F.date_add(today, h)
    if align == "reference":
        dw = F.pmod(weekday + h - 1, F.lit(7)) + 1
        dm = F.pmod(monthday + h - 1, F.lit(31)) + 1
    elif align == "calendar":
        dw, dm = F.dayofweek(day), F.dayofmonth(day)
    else:
        raise ValueError(f"unknown alignment {align!r}")
    g, m = F.col("g"), F.col("mean")
    base = F.when(F.abs(g) > 0.05, m * (F.lit(1.0) + g * h / F.lit(30.0))).otherwise(m)
    wk = F.coalesce(F.try_element_at("weekly_pattern", dw.cast("int")), F.lit(1.0))
    mo = F.coalesce(F.try_element_at("monthly_pattern", dm.cast("int")), F.lit(1.0))
    p = (base + F.col("slope") * h) * wk * mo
    if seed is not None:
        u = seeded_uniform(seed, -50, 50, *[F.col(c) for c in by], h)
        p = p + p * F.col("cv") * u / F.lit(1000.0)
    value = half_up(F.greatest(p, F.lit(0.0)))
    has_history = F.coalesce(F.col("n"), F.lit(0)) > 0
    forecast = F.when(has_history, value).otherwise(F.lit(1.0)).cast("bigint")
    return steps.select(*by, day.alias("day"), h.cast("int").alias("h"), forecast.alias("forecast"))


def linear_forecast(series: DataFrame, horizon: int = 30, by: tuple[str, ...] = ()) -> DataFrame:
    """``max(0, slope (n - 1 + h) + intercept)``, not rounded."""
    stats = _steps(series_stats(series, by), horizon)
    h = F.col("h")
    value = F.greatest(F.col("slope") * (F.col("n") - 1 + h) + F.col("intercept"), F.lit(0.0))
    return stats.select(*by, h.cast("int").alias("h"), value.alias("forecast"))


def positional_seasonality(series: DataFrame, by: tuple[str, ...] = (), periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Slot mean over the overall mean for ``x mod P``; no rows when n < 7."""
    ix = indexed(series, by).where(F.col("n") >= 7)
    means = _group(ix, by).agg(F.avg("y").alias("_m"))
    slots = ix.withColumn("period", F.explode(F.array(*[F.lit(p) for p in periods]))).withColumn(
        "slot", F.pmod(F.col("x"), F.col("period"))
    )
    per = _group(slots, by, "period", "slot").agg(F.avg("y").alias("_v"))
    joined = per.join(means, list(by)) if by else per.crossJoin(means)
    return joined.select(
        *by,
        F.col("period").cast("int").alias("period"),
        F.col("slot").cast("int").alias("slot"),
        F.when(F.col("_m") > 0, F.col("_v") / F.col("_m")).otherwise(F.lit(1.0)).alias("seasonal_index"),
    )


def recursive_forecast(
    series: DataFrame, as_of: dt.date | Column, horizon: int = 30, by: tuple[str, ...] = (), seed: int | None = None
) -> DataFrame:
    """Forecast that feeds each step's value into the next.

    ``L(0)`` is the last value; ``p = (L(h-1) + slope h) P7[(w+h-1) mod 7]
    P30[(j+h-1) mod 30]`` and ``L(h) = max(0, p)``, carried unrounded and
    reported rounded. A series shorter than 7 forecasts ``round(mean)``; an
    empty one gives no rows. With a seed, ``L(h) = max(0, p + p cv u / 1000)``
    for a seeded ``u`` in -100..100, and a short series forecasts
    ``max(0, round(mean (0.7 + v / 100)))`` for a seeded ``v`` in 0..60.
    """
    slots = (_Slots("p7", F.pmod("x", F.lit(7)), range(7)), _Slots("p30", F.pmod("x", F.lit(30)), range(30)))
    fitted = _with_slots(series, by, *slots).where(F.col("n") > 0)
    today, w, j = _calendar(as_of)
    slope = F.col("slope")

    keys = [F.col(c) for c in by]

    def step(acc: Column, h: Column) -> Column:
        s7 = F.coalesce(F.try_element_at(F.col("p7"), F.pmod(w + h - 1, F.lit(7))), F.lit(1.0))
        s30 = F.coalesce(F.try_element_at(F.col("p30"), F.pmod(j + h - 1, F.lit(30))), F.lit(1.0))
        p = (F.element_at(acc, -1) + slope * h) * s7 * s30
        if seed is not None:
            p = p + p * F.col("cv") * seeded_uniform(seed, -100, 100, *keys, h) / F.lit(1000.0)
        return F.concat(acc, F.array(F.greatest(F.lit(0.0), p)))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.array(F.col("last_y")), step)
    levels = fitted.withColumn("_path", F.slice(path, 2, horizon))
    out = levels.select(*by, "n", "mean", F.posexplode("_path").alias("_i", "_level"))
    h = (F.col("_i") + 1).cast("int")
    short = F.col("mean")
    if seed is not None:
        short = F.col("mean") * (F.lit(0.7) + seeded_uniform(seed, 0, 60, *keys, h) / F.lit(100.0))
    value = F.when(F.col("n") < 7, F.greatest(half_up(short), F.lit(0.0))).otherwise(half_up(F.col("_level")))
    return out.select(*by, F.date_add(today, h).alias("day"), h.alias("h"), value.alias("forecast"))


# Reference SQL over the shop tables for the default business date, 2024-06-30:
# the series is the sale count per day with sales from 2024-04-01 to 2024-06-30.
_SERIES_SQL = """
WITH s AS (
  SELECT CAST(sale_date AS DATE) AS day, CAST(count(*) AS DOUBLE) AS y FROM sale_headers
  WHERE sale_date >= TIMESTAMP '2024-04-01' AND sale_date < TIMESTAMP '2024-07-01' GROUP BY 1
), ix AS (SELECT day, y, row_number() OVER (ORDER BY day) - 1 AS x, count(*) OVER () AS n FROM s),
st AS (
  SELECT CAST(count(*) AS BIGINT) AS n, coalesce(avg(y), 0) AS m,
         CASE WHEN count(*) >= 2 THEN coalesce(regr_slope(y, x), 0) ELSE 0 END AS slope,
         CASE WHEN count(*) >= 2 THEN coalesce(regr_intercept(y, x), 0) ELSE 0 END AS intercept,
         CASE WHEN count(*) >= 2 AND avg(y) > 0 THEN stddev_pop(y) / avg(y) ELSE 0.1 END AS cv,
         avg(y) FILTER (WHERE x < 7) AS f7, avg(y) FILTER (WHERE x >= n - 7) AS l7
  FROM ix
)
"""

LINEAR_TREND_SQL = _SERIES_SQL + "SELECT n, CAST(slope AS DOUBLE) AS slope, CAST(intercept AS DOUBLE) AS intercept FROM st"

VOLATILITY_SQL = _SERIES_SQL + "SELECT n, CAST(m AS DOUBLE) AS mean, CAST(cv AS DOUBLE) AS cv FROM st"

GROWTH_RATE_SQL = _SERIES_SQL + """
SELECT n, CAST(CASE WHEN n >= 14 AND f7 > 0 THEN (l7 - f7) / f7 ELSE 0 END AS DOUBLE) AS g FROM st
"""

TREND_INDICATORS_SQL = _SERIES_SQL + """
SELECT CAST(slope AS DOUBLE) AS linear_trend,
       CAST(CASE WHEN n >= 8 AND f7 > 0 THEN (l7 - f7) / f7 ELSE 0 END AS DOUBLE) AS exponential_trend FROM st
"""

WEEKDAY_INDEX_SQL = _SERIES_SQL + """
SELECT CAST(dayofweek(day) + 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN st.m > 0 THEN avg(y) / st.m ELSE 1.0 END AS DOUBLE) AS seasonal_index
FROM ix, st GROUP BY 1, st.m ORDER BY 1
"""

MONTHDAY_INDEX_SQL = _SERIES_SQL + """
SELECT CAST(dayofmonth(day) AS INTEGER) AS day_of_month,
       CAST(CASE WHEN st.m > 0 THEN avg(y) / st.m ELSE 1.0 END AS DOUBLE) AS seasonal_index
FROM ix, st GROUP BY 1, st.m ORDER BY 1
"""

LINEAR_FORECAST_SQL = _SERIES_SQL + """
SELECT CAST(h AS INTEGER) AS h, CAST(greatest(slope * (n - 1 + h) + intercept, 0) AS DOUBLE) AS forecast
FROM st, range(1, 31) t(h) ORDER BY h
"""

POSITIONAL_SEASONALITY_SQL = _SERIES_SQL + """
SELECT CAST(p AS INTEGER) AS period, CAST(x % p AS INTEGER) AS slot,
       CAST(CASE WHEN st.m > 0 THEN avg(y) / st.m ELSE 1.0 END AS DOUBLE) AS seasonal_index
FROM ix, st, (VALUES (7), (30)) v(p) WHERE ix.n >= 7 GROUP BY 1, 2, st.m ORDER BY 1, 2
"""

# Seasonal forecast for 2024-06-30 (a Sunday, weekday 0, day of month 30),
# reference alignment, noise off.
SALES_FORECAST_SQL = _SERIES_SQL + """
, wk AS (SELECT CAST(dayofweek(day) + 1 AS INTEGER) AS k, avg(y) AS v FROM ix GROUP BY 1),
mo AS (SELECT CAST(dayofmonth(day) AS INTEGER) AS k, avg(y) AS v FROM ix GROUP BY 1),
gr AS (SELECT CASE WHEN n >= 14 AND f7 > 0 THEN (l7 - f7) / f7 ELSE 0 END AS g FROM st),
steps AS (SELECT CAST(h AS INTEGER) AS h FROM range(1, 31) t(h))
SELECT DATE '2024-06-30' + steps.h AS day, steps.h,
  CAST(CASE WHEN st.n = 0 THEN 1 ELSE round(greatest(
    (CASE WHEN abs(gr.g) > 0.05 THEN st.m * (1 + gr.g * steps.h / 30) ELSE st.m END + st.slope * steps.h)
    * coalesce(CASE WHEN st.m > 0 THEN wk.v / st.m ELSE 1.0 END, 1.0)
    * coalesce(CASE WHEN st.m > 0 THEN mo.v / st.m ELSE 1.0 END, 1.0), 0)) END AS BIGINT) AS forecast
FROM steps CROSS JOIN st CROSS JOIN gr
LEFT JOIN wk ON wk.k = (steps.h - 1) % 7 + 1
LEFT JOIN mo ON mo.k = (30 + steps.h - 1) % 31 + 1
ORDER BY steps.h
"""

# Recursive forecast for 2024-06-30 (weekday 0, day of month 30), noise off.
RECURSIVE_FORECAST_SQL = _SERIES_SQL.replace("WITH s AS", "WITH RECURSIVE s AS", 1) + """
, p7 AS (SELECT CAST(x % 7 AS INTEGER) AS k, avg(y) / (SELECT m FROM st) AS v FROM ix GROUP BY 1),
p30 AS (SELECT CAST(x % 30 AS INTEGER) AS k, avg(y) / (SELECT m FROM st) AS v FROM ix GROUP BY 1),
last AS (SELECT y AS last_y FROM ix WHERE x = n - 1),
rec(h, level) AS (
  SELECT 0, CAST(last_y AS DOUBLE) FROM last
  UNION ALL
  SELECT rec.h + 1,
         greatest(0.0, (rec.level + (SELECT slope FROM st) * (rec.h + 1))
                       * coalesce((SELECT v FROM p7 WHERE p7.k = rec.h % 7), 1.0)
                       * coalesce((SELECT v FROM p30 WHERE p30.k = (30 + rec.h) % 30), 1.0))
  FROM rec WHERE rec.h < 30
)
SELECT DATE '2024-06-30' + CAST(h AS INTEGER) AS day, CAST(h AS INTEGER) AS h,
       CAST(CASE WHEN (SELECT n FROM st) < 7 THEN round((SELECT m FROM st)) ELSE round(level) END AS DOUBLE) AS forecast
FROM rec WHERE h >= 1 ORDER BY h
"""

_KEYED_SERIES_SQL = """
WITH s AS (
  SELECT user_id, CAST(sale_date AS DATE) AS day, CAST(count(*) AS DOUBLE) AS y FROM sale_headers
  WHERE sale_date >= TIMESTAMP '2024-04-01' AND sale_date < TIMESTAMP '2024-07-01' GROUP BY 1, 2
), ix AS (
  SELECT user_id, day, y, row_number() OVER (PARTITION BY user_id ORDER BY day) - 1 AS x,
         count(*) OVER (PARTITION BY user_id) AS n FROM s
), st AS (
  SELECT user_id, count(*) AS n, avg(y) AS m,
         CASE WHEN count(*) >= 2 THEN coalesce(regr_slope(y, x), 0) ELSE 0 END AS slope,
         CASE WHEN count(*) >= 2 AND avg(y) > 0 THEN stddev_pop(y) / avg(y) ELSE 0.1 END AS cv,
         avg(y) FILTER (WHERE x < 7) AS f7, avg(y) FILTER (WHERE x >= n - 7) AS l7
  FROM ix GROUP BY user_id
), wk AS (
  SELECT ix.user_id, map_from_entries(list(struct_pack(k := k, v := v) ORDER BY k)) AS weekly FROM (
    SELECT user_id, CAST(dayofweek(day) + 1 AS INTEGER) AS k, avg(y) AS a FROM ix GROUP BY 1, 2
  ) ix JOIN st USING (user_id), LATERAL (SELECT CASE WHEN st.m > 0 THEN ix.a / st.m ELSE 1.0 END AS v)
  GROUP BY ix.user_id
), mo AS (
  SELECT ix.user_id, map_from_entries(list(struct_pack(k := k, v := v) ORDER BY k)) AS monthly FROM (
    SELECT user_id, CAST(dayofmonth(day) AS INTEGER) AS k, avg(y) AS a FROM ix GROUP BY 1, 2
  ) ix JOIN st USING (user_id), LATERAL (SELECT CASE WHEN st.m > 0 THEN ix.a / st.m ELSE 1.0 END AS v)
  GROUP BY ix.user_id
)
"""

CASHIER_SALES_PATTERNS_SQL = _KEYED_SERIES_SQL + """
SELECT st.user_id, CAST(m AS DOUBLE) AS average_daily_sales, CAST(slope AS DOUBLE) AS trend,
       CAST(cv AS DOUBLE) AS volatility,
       CAST(CASE WHEN n >= 14 AND f7 > 0 THEN (l7 - f7) / f7 ELSE 0 END AS DOUBLE) AS growth_rate,
       weekly AS weekly_pattern, monthly AS monthly_pattern
FROM st JOIN wk USING (user_id) JOIN mo USING (user_id)
"""

SALES_PATTERNS_SQL = (
    CASHIER_SALES_PATTERNS_SQL.replace("SELECT user_id, CAST(sale_date AS DATE) AS day", "SELECT 0 AS user_id, CAST(sale_date AS DATE) AS day")
    .replace("SELECT st.user_id, CAST(m AS DOUBLE)", "SELECT CAST(m AS DOUBLE)")
)

# Per-product seasonal forecast for 2024-06-30: each product's series is the
# number of distinct sales holding it per day with such sales, 2024-04-01 to
# 2024-06-30; a product without any gets 1 at every step.
PRODUCT_SALES_FORECAST_SQL = """
WITH s AS (
  SELECT i.product_id, CAST(h.sale_date AS DATE) AS day, CAST(count(DISTINCT i.sale_id) AS DOUBLE) AS y
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  WHERE h.sale_date >= TIMESTAMP '2024-04-01' AND h.sale_date < TIMESTAMP '2024-07-01' GROUP BY 1, 2
), ix AS (
  SELECT product_id, day, y, row_number() OVER (PARTITION BY product_id ORDER BY day) - 1 AS x,
         count(*) OVER (PARTITION BY product_id) AS n FROM s
), st AS (
  SELECT product_id, count(*) AS n, avg(y) AS m,
         CASE WHEN count(*) >= 2 THEN coalesce(regr_slope(y, x), 0) ELSE 0 END AS slope,
         CASE WHEN count(*) >= 14 AND avg(y) FILTER (WHERE x < 7) > 0
              THEN (avg(y) FILTER (WHERE x >= n - 7) - avg(y) FILTER (WHERE x < 7)) / avg(y) FILTER (WHERE x < 7)
              ELSE 0 END AS g
  FROM ix GROUP BY product_id
), wk AS (SELECT product_id, CAST(dayofweek(day) + 1 AS INTEGER) AS k, avg(y) AS a FROM ix GROUP BY 1, 2),
mo AS (SELECT product_id, CAST(dayofmonth(day) AS INTEGER) AS k, avg(y) AS a FROM ix GROUP BY 1, 2),
steps AS (SELECT CAST(h AS INTEGER) AS h FROM range(1, 31) t(h))
SELECT p.product_id, DATE '2024-06-30' + steps.h AS day, steps.h,
  CAST(CASE WHEN st.n IS NULL THEN 1 ELSE round(round(greatest(
    (CASE WHEN abs(st.g) > 0.05 THEN st.m * (1 + st.g * steps.h / 30) ELSE st.m END + st.slope * steps.h)
    * coalesce(CASE WHEN st.m > 0 THEN wk.a / st.m ELSE 1.0 END, 1.0)
    * coalesce(CASE WHEN st.m > 0 THEN mo.a / st.m ELSE 1.0 END, 1.0), 0), 9)) END AS BIGINT) AS forecast
FROM inventory p CROSS JOIN steps
LEFT JOIN st ON st.product_id = p.product_id
LEFT JOIN wk ON wk.product_id = p.product_id AND wk.k = (steps.h - 1) % 7 + 1
LEFT JOIN mo ON mo.product_id = p.product_id AND mo.k = (30 + steps.h - 1) % 31 + 1
"""
