"""How long orders wait for their money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.calendar import month_label
from basketry.operators.cleaning import CANCELLED

CAPTURED = "captured"
MICROSECONDS_AN_HOUR = 3_600_000_000

# Quantiles may be off by one rank in this many.
QUANTILE_ACCURACY = 10_000


def first_captures(payments: DataFrame) -> DataFrame:
    """``order_id, paid_at, payment_method`` of each order's earliest dated captured payment, ties to the smaller payment id."""
    captured = payments.where((F.col("status") == CAPTURED) & F.col("payment_date").isNotNull() & F.col("order_id").isNotNull())
    first = captured.groupBy("order_id").agg(F.min(F.struct("payment_date", "payment_id", "payment_method")).alias("first"))
    return first.select("order_id", F.col("first.payment_date").alias("paid_at"), "first.payment_method")


def payment_capture_latency(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Hours from order to first captured payment: orders, mean, median and 90 % point per order month and method.

    Cancelled and undated orders and those without a captured payment are left out.
    Hours are negative when the payment came first.
    """
    placed = orders.where((F.col("status") != CANCELLED) & F.col("order_date").isNotNull()).select("order_id", "order_date")
    hours = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("paid_at")) / F.lit(MICROSECONDS_AN_HOUR)
    waits = placed.join(first_captures(payments), "order_id").select(
        month_label("order_date").alias("order_month"), "payment_method", hours.alias("hours")
    )
    return waits.groupBy("order_month", "payment_method").agg(
        F.count("*").alias("orders"),
        F.avg("hours").alias("mean_hours"),
        F.percentile_approx("hours", 0.5, QUANTILE_ACCURACY).alias("p50_hours"),
        F.percentile_approx("hours", 0.9, QUANTILE_ACCURACY).alias("p90_hours"),
    )
