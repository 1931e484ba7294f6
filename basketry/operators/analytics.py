"""Analytics over the marts: KPIs, growth, forecast, rankings and concentration.

Most of these reduce a mart to a handful of rows. Windows without a partition
appear only over tables whose size is bounded by the calendar or by the number
of channels or segments (months, channels, the last 14 days), never over
customers or orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import month_label
from basketry.operators.facts import REFUND_AMOUNT, REVENUE
from basketry.operators.marts import SPEND, ratio, zero_ratio
from basketry.operators.ranking import exact_rank
from basketry.sources.raw import SEQ

FORECAST_METHOD = "14-day moving average"


def kpi_summary(daily: DataFrame, ltv: DataFrame, roi: DataFrame) -> DataFrame:
    """One row of eleven headline KPIs. A zero denominator gives 0 here, unlike the marts.

    Revenue, profit, orders and refunds come from the daily mart (undated orders
    excluded); buyers and repeat buyers from customer_ltv; spend from marketing_roi
    (undated months included).
    """
    d = daily.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast(REVENUE).alias("gross_profit"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("refunds"), F.lit(0)).cast(REFUND_AMOUNT).alias("_refunds"),
    )
    c = ltv.agg(
        F.count_if(F.col("orders") > 0).alias("customers"),
        F.count_if(F.col("orders") > 1).alias("_repeat"),
        ratio(F.sum("ltv"), F.count(F.lit(1))).alias("average_ltv"),
    )
    s = roi.agg(F.coalesce(F.sum("spend"), F.lit(0)).cast(SPEND).alias("_spend"))
    # Three one-row aggregates side by side.
    row = d.crossJoin(c).crossJoin(s)
    return row.select(
        "revenue",
        "gross_profit",
        zero_ratio("gross_profit", "revenue").alias("gross_margin"),
        zero_ratio("revenue", "orders").alias("average_order_value"),
        zero_ratio("_repeat", "customers").alias("repeat_purchase_rate"),
        zero_ratio("_refunds", "revenue").alias("refund_rate"),
        F.col("customers").cast("bigint").alias("customers"),
        "orders",
        "average_ltv",
        zero_ratio("_spend", "customers").alias("cac"),
        zero_ratio("revenue", "_spend").alias("roas"),
    )


def monthly_growth(daily: DataFrame) -> DataFrame:
    """Months with daily rows: revenue, profit, change from the previous row, margin and its change.

    "Previous" is the previous month that has a row, so gaps are skipped. Growth
    from zero revenue is null.
    """
    months = daily.groupBy(month_label("date", undated=None).alias("month")).agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("gross_profit").cast(REVENUE).alias("gross_profit"),
    )
    # One row per calendar month: a few hundred rows at most.
    w = Window.orderBy("month")
    margin = ratio("gross_profit", "revenue")
    with_margin = months.withColumn("gross_margin", margin)
    return with_margin.select(
        "month",
        "revenue",
        "gross_profit",
        (ratio("revenue", F.lag("revenue").over(w)) - F.lit(1.0)).alias("revenue_mom_change"),
        "gross_margin",
        (F.col("gross_margin") - F.lag("gross_margin").over(w)).alias("margin_delta"),
    )


def latest_month_change(growth: DataFrame) -> DataFrame:
    """The last month's revenue, change and margin, only when at least two months exist."""
    w = Window.orderBy(F.desc("month"))
    counted = growth.select(
        "*", F.count(F.lit(1)).over(Window.partitionBy()).alias("_months"), F.row_number().over(w).alias("_pos")
    )
    return counted.filter((F.col("_pos") == 1) & (F.col("_months") >= 2)).select(
        "month", "revenue", "revenue_mom_change", "gross_margin", "margin_delta"
    )


def revenue_forecast(daily: DataFrame, periods: int = 14, window: int = 14) -> DataFrame:
    """Flat forecast: the mean revenue of the last ``window`` daily rows, for ``periods`` days.

    The window counts rows, not calendar days, so gaps widen it. ``periods=0``
    gives no rows; a negative value is an error. No history gives no rows.
    """
    if periods < 0:
        raise ValueError(f"periods must be >= 0, got {periods}")
    recent = daily.select("date", "revenue").orderBy(F.desc("date")).limit(window)
    basis = recent.agg(
        F.max("date").alias("_last"),
        ratio(F.sum("revenue"), F.count(F.lit(1))).alias("forecast_revenue"),
    ).filter(F.col("_last").isNotNull())
    if periods == 0:
        basis = basis.filter(F.lit(False))
    days = basis.select(
        F.explode(F.sequence(F.lit(1), F.lit(max(periods, 1)))).alias("_step"), "_last", "forecast_revenue"
    )
    return days.select(
        F.date_add("_last", F.col("_step")).cast("timestamp_ntz").alias("date"),
        "forecast_revenue",
        F.lit(FORECAST_METHOD).alias("method"),
    )


def trailing_revenue_average(daily: DataFrame, window: int = 14) -> DataFrame:
    """Per revenue day: mean revenue over that row and up to ``window - 1`` earlier rows.

    The frame is rows, not days. The window runs over the daily mart, one row per
    calendar day, so its single ordered partition is bounded by the calendar.
    """
    w = Window.orderBy("date").rowsBetween(-(window - 1), 0)
    return daily.select(
        "date",
        "revenue",
        F.count(F.lit(1)).over(w).cast("int").alias("window_rows"),
        ratio(F.sum("revenue").over(w), F.count(F.lit(1)).over(w)).alias("trailing_mean"),
    )


def channel_roas_ranking(roi: DataFrame) -> DataFrame:
    """Channels by unweighted mean monthly ROAS (nulls skipped), with total spend and rank.

    Each month weighs one regardless of spend. Highest first, nulls last, ties by
    channel name.
    """
    per_channel = roi.groupBy("channel").agg(
        F.avg("roas").alias("mean_roas"), F.sum("spend").cast(SPEND).alias("total_spend")
    )
    # One row per channel.
    w = Window.orderBy(F.desc_nulls_last("mean_roas"), F.asc("channel"))
    return per_channel.select("channel", "mean_roas", "total_spend", F.row_number().over(w).cast("int").alias("rank"))


def revenue_concentration(ltv: DataFrame, share: float = 0.2, order: str = SEQ) -> DataFrame:
    """Share of all customer revenue held by the top ``share`` of customer_ltv rows.

    ``k = max(1, floor(share * n))`` where ``n`` counts every row, non-buyers
    included. The top rows come from an exact distributed rank.
    """
    n = ltv.count()
    k = max(1, int(share * n))
    tie = F.col(order) if order in ltv.columns else F.col("customer_id")
    ranked = exact_rank(ltv.select("revenue", tie.alias("_tie")), [-F.col("revenue"), F.col("_tie")], name="_rank")
    totals = ranked.agg(
        F.coalesce(F.sum(F.when(F.col("_rank") <= k, F.col("revenue"))), F.lit(0)).cast(REVENUE).alias("top_revenue"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("total_revenue"),
    )
    return totals.select(
        F.lit(n).cast("bigint").alias("customers"),
        F.lit(k).cast("bigint").alias("top_customers"),
        "top_revenue",
        "total_revenue",
        ratio("top_revenue", "total_revenue").alias("share"),
    )


def lowest_margin_product(products: DataFrame) -> DataFrame:
    """The product with the smallest gross margin (nulls last, ties by product id)."""
    return (
        products.orderBy(F.asc_nulls_last("gross_margin"), F.asc("product_id"))
        .limit(1)
        .select("product_id", "name", "category", "gross_margin")
    )


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: distinct customers and summed monetary value, highest revenue first."""
    return (
        rfm.groupBy("segment")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("monetary").cast(REVENUE).alias("revenue"),
        )
        .orderBy(F.desc("revenue"), F.asc("segment"))
    )


def cohort_matrix(retention: DataFrame, periods: list[int] | None = None) -> DataFrame:
    """Cohorts as rows and periods as columns of retention rate; empty cells are 0.

    Give ``periods`` for a fixed schema; otherwise the distinct periods present
    are looked up first (at most one per calendar month).
    """
    if periods is None:
        periods = sorted(r[0] for r in retention.select("period_number").distinct().collect())
    pivoted = retention.groupBy("cohort_month").pivot("period_number", periods).agg(F.max("retention_rate"))
    return pivoted.fillna(0.0).orderBy("cohort_month")


__all__ = [
    "FORECAST_METHOD",
    "channel_roas_ranking",
    "cohort_matrix",
    "kpi_summary",
    "latest_month_change",
    "lowest_margin_product",
    "monthly_growth",
    "revenue_concentration",
    "revenue_forecast",
    "rfm_segment_summary",
    "trailing_revenue_average",
]
