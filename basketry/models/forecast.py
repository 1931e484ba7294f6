"""Daily revenue forecast from a regression on trend and seasonality.

Instead of repeating a flat mean, the forecast fits
``revenue ~ trend + weekly harmonics + yearly harmonics`` by least squares
(Spark MLlib's linear regression) over the daily revenue mart and extends the
fitted curve over the following days. The daily mart has one row per calendar
day, so the training table is bounded by the calendar, not by order volume.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METHOD = "linear trend with weekly and yearly seasonality"
WEEKLY_HARMONICS = 3
YEARLY_HARMONICS = 4
YEAR_DAYS = 365.25


def _harmonics(t: Column) -> list[Column]:
    terms = []
    for period, count, name in ((7.0, WEEKLY_HARMONICS, "w"), (YEAR_DAYS, YEARLY_HARMONICS, "y")):
        for k in range(1, count + 1):
            angle = t * F.lit(2 * math.pi * k / period)
            terms += [F.sin(angle).alias(f"_{name}sin{k}"), F.cos(angle).alias(f"_{name}cos{k}")]
    return terms


def seasonal_design(days: DataFrame, origin: Column) -> DataFrame:
    """Add ``_t`` (days since origin) and the sine/cosine terms of each season."""
    t = F.datediff(F.col("date"), origin).cast("double")
    return days.select("*", t.alias("_t"), *_harmonics(t))


def feature_names() -> list[str]:
    names = ["_t"]
    for name, count in (("w", WEEKLY_HARMONICS), ("y", YEARLY_HARMONICS)):
        for k in range(1, count + 1):
            names += [f"_{name}sin{k}", f"_{name}cos{k}"]
    return names


def learned_revenue_forecast(daily: DataFrame, periods: int = 14, reg_param: float = 0.0) -> DataFrame:
    """``date, forecast_revenue, method`` for ``periods`` days after the last revenue day."""
    if periods < 0:
        raise ValueError(f"periods must be >= 0, got {periods}")
    history = daily.select("date", F.col("revenue").cast("double").alias("revenue"))
    bounds = history.agg(F.min("date").alias("_origin"), F.max("date").alias("_last"))
    # One row of bounds next to every day.
    train = seasonal_design(history.crossJoin(F.broadcast(bounds)), F.col("_origin"))
    assembler = VectorAssembler(inputCols=feature_names(), outputCol="_features")
    model = LinearRegression(labelCol="revenue", featuresCol="_features", regParam=reg_param).fit(
        assembler.transform(train)
    )
    future = bounds.filter(F.col("_last").isNotNull()).select(
        F.explode(F.sequence(F.lit(1), F.lit(max(periods, 1)))).alias("_step"), "_origin", "_last"
    )
    if periods == 0:
        future = future.filter(F.lit(False))
    future = seasonal_design(future.withColumn("date", F.date_add("_last", F.col("_step"))), F.col("_origin"))
    predicted = model.transform(assembler.transform(future))
    return predicted.select(
        F.col("date").cast("timestamp_ntz").alias("date"),
        F.col("prediction").alias("forecast_revenue"),
        F.lit(METHOD).alias("method"),
    )
