"""How long new customers take to earn back what their channel cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import UNDATED, month_index, month_label
from basketry.operators.facts import REVENUE
from basketry.operators.marts import SPEND, monthly_channel_signups, monthly_channel_spend


def cohort_profit(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Gross profit per ``cohort_month, channel, period``, the calendar months since signup.

    Orders are summed per customer and month before they meet the customers, so a
    customer with many orders is a few rows by then. A customer id in several cohorts
    counts in each.
    """
    members = customers.where("signup_date IS NOT NULL").select(
        "customer_id", F.col("acquisition_channel").alias("channel"),
        month_label("signup_date").alias("cohort_month"), month_index("signup_date").alias("signup"),
    ).distinct()
    earned = fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy(
        "customer_id", month_index("order_date").alias("month")
    ).agg(F.sum("gross_profit").alias("gross_profit"))
    period = (F.col("month") - F.col("signup")).cast("int").alias("period")
    return members.join(earned, "customer_id").where("month >= signup").groupBy("cohort_month", "channel", period).agg(
        F.sum("gross_profit").alias("gross_profit")
    )


def channel_payback(fact: DataFrame, customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Per signup month and channel: new customers, spend, their gross profit so far, and months to payback.

    ``payback_months`` is the first period at whose end the profit since signup is at
    least the spend; null if that hasn't happened or nothing was spent.
    """
    cohorts = monthly_channel_signups(customers).where(F.col("month") != UNDATED).join(
        monthly_channel_spend(spend), ["month", "channel"], "left"
    ).select(
        F.col("month").alias("cohort_month"), "channel", "new_customers",
        F.coalesce("spend", F.lit(0)).cast(SPEND).alias("spend"),
    )
    so_far = F.sum("gross_profit").over(Window.partitionBy("cohort_month", "channel").orderBy("period"))
    profit = cohort_profit(fact, customers).withColumn("so_far", so_far)
    paid_back = (F.col("spend") > 0) & (F.col("so_far") >= F.col("spend"))
    return cohorts.join(profit, ["cohort_month", "channel"], "left").groupBy(*cohorts.columns).agg(
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast(REVENUE).alias("gross_profit"),
        F.min(F.when(paid_back, F.col("period"))).alias("payback_months"),
    ).select("cohort_month", "channel", "new_customers", "spend", "gross_profit", "payback_months")
