"""How far the daily revenue forecast would have missed, had it been made on each past day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.marts import ratio


def forecast_backtest(daily: DataFrame, horizons: int = 14, window: int = 14) -> DataFrame:
    """Errors of the flat forecast per number of days ahead, one row per horizon with a comparison.

    Every row of ``daily`` serves once as the last known day: the forecast is the mean
    revenue of that row and the ``window - 1`` rows before it. It is compared with the
    days 1 to ``horizons`` calendar days later that have a row. ``mean_error`` is above
    zero if forecasts were too high; ``relative_error`` is the sum of absolute errors by
    the sum of absolute revenue, null when that is 0.

    ``daily`` has one row per calendar day, so one task can order it. It is read twice.
    """
    known = Window.orderBy("date").rowsBetween(1 - window, Window.currentRow)
    forecasts = daily.select("date", ratio(F.sum("revenue").over(known), F.count("*").over(known)).alias("forecast"))
    ahead = forecasts.select("date", "forecast", F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon"))
    actual = daily.select("date", F.col("revenue").cast("double").alias("actual"))
    compared = ahead.select(F.date_add("date", F.col("horizon")).alias("date"), "horizon", "forecast").join(actual, "date")
    error = F.col("forecast") - F.col("actual")
    return compared.groupBy("horizon").agg(
        F.count("*").alias("forecasts"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        ratio(F.sum(F.abs(error)), F.sum(F.abs("actual"))).alias("relative_error"),
    )
