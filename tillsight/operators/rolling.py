"""The same figures for many business dates at once: every day's own window and forecast, and how good past forecasts were."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators import forecast as fc
from tillsight.schema import MONEY_SUM


def trailing_days(daily: DataFrame, origins: DataFrame, days: int = 90) -> DataFrame:
    """The rows of ``daily`` once for each ``origin`` they are at most ``days`` days before.

    ``daily`` has one row per day; ``origins`` holds days as ``origin``. A day is copied to the ``days + 1`` dates whose
    window holds it, so the work grows with the number of days, not with its square.
    """
    dates = F.sequence(F.col("day"), F.date_add("day", days))
    return daily.withColumn("origin", F.explode(dates)).join(origins, "origin", "left_semi")


def day_figures(daily: DataFrame) -> DataFrame:
    """For each day with sales what a report run on it shows: its own figures, those of the 30 days before, and the next day's forecast.

    ``daily``: ``day, sales_count, revenue``.
    """
    windows = trailing_days(daily, daily.select(F.col("day").alias("origin")))
    ago = F.datediff("origin", "day")
    recent = (ago >= 1) & (ago <= 30)
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)
    totals = windows.groupBy("origin").agg(
        F.sum(F.when(ago == 0, F.col("sales_count"))).alias("today_sales"),
        money(F.when(ago == 0, F.col("revenue"))).alias("today_revenue"),
        F.coalesce(F.sum(F.when(recent, F.col("sales_count"))), F.lit(0)).alias("sales_30"),
        money(F.when(recent, F.col("revenue"))).alias("revenue_30"),
    )
    ahead = fc.sales_forecast(windows, F.col("origin"), 1, by=("origin",)).select("origin", F.col("forecast").alias("next_forecast"))
    return totals.join(ahead, "origin").withColumnRenamed("origin", "day")


def forecast_backtest(daily: DataFrame, today: dt.date, horizon: int = 30, history: int = 90) -> DataFrame:
    """Mean absolute error of each forecast by days ahead, over all days it could have been made: ``method, h, origins, mean_absolute_error``.

    ``daily``: ``day, sales_count``. A forecast is made on every day with sales that has ``history`` days before it and more
    than ``horizon`` days up to ``today``, when its outcome is known. All forecasts are fitted in one pass, one series per such day.
    """
    known = daily.where(F.col("day") < F.lit(today)).select("day", "sales_count")
    first = known.agg(F.min("day").alias("_first"))
    origins = known.crossJoin(F.broadcast(first)).where(
        (F.datediff("day", "_first") >= history) & (F.col("day") <= F.lit(today - dt.timedelta(days=horizon + 1)))
    ).select(F.col("day").alias("origin"))
    windows, made_on = trailing_days(known, origins, history), F.col("origin")
    forecasts = {
        "seasonal": fc.sales_forecast(windows, made_on, horizon, by=("origin",)),
        "linear": fc.linear_forecast(windows, horizon, by=("origin",)),
        "recursive": fc.recursive_forecast(windows, made_on, horizon, by=("origin",)),
    }
    made = None
    for method, df in forecasts.items():
        part = df.select(F.lit(method).alias("method"), "origin", "h", F.col("forecast").cast("double").alias("forecast"))
        made = part if made is None else made.unionByName(part)
    outcome = known.select("day", F.col("sales_count").alias("actual"))
    error = F.abs(F.col("forecast") - F.coalesce("actual", F.lit(0)))
    return (
        made.withColumn("day", F.date_add("origin", F.col("h")))
        .join(outcome, "day", "left")
        .groupBy("method", "h")
        .agg(F.count(F.lit(1)).alias("origins"), F.avg(error).alias("mean_absolute_error"))
    )
