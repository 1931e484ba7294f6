"""The six marts built on the fact table.

Every mart aggregates before it joins: the fact is first reduced to the grain
the join needs (customer, customer-month, ...), so a customer who places a large
share of all orders is combined map-side instead of flooding one join task.
Ratios are doubles and null when the denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from basketry.functions.calendar import month_index, month_label
from basketry.operators.facts import REFUND_AMOUNT, REVENUE

UNITS = DecimalType(38, 3)
SPEND = DecimalType(38, 4)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def zero_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Like :func:`ratio`, but 0 instead of null on a zero denominator (KPI convention)."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def _sum_or_zero(c: str, dtype: DecimalType) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Per order day: revenue after refunds, profit, orders, buyers, units, refunds, ratios.

    Undated orders are excluded; days without orders are absent. ``orders`` counts
    fact rows, which are unique per order id.
    """
    daily = (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("date"))
        .agg(
            F.sum("net_revenue").cast(REVENUE).alias("revenue"),
            _sum_or_zero("gross_profit", REVENUE).alias("gross_profit"),
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("quantity").cast(UNITS).alias("units_sold"),
            F.sum("refund_amount").cast(REFUND_AMOUNT).alias("refunds"),
        )
    )
    return daily.select(
        "*",
        ratio("gross_profit", "revenue").alias("gross_margin"),
        ratio("revenue", "orders").alias("average_order_value"),
    )


def customer_order_totals(fact: DataFrame) -> DataFrame:
    """Per fact customer id (exact text): revenue, profit, orders, first/last order, refunds."""
    return (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("net_revenue").alias("revenue"),
            F.sum("gross_profit").alias("gross_profit"),
            F.count(F.lit(1)).alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("refund_amount").alias("refunds"),
        )
    )


def customer_ltv(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per clean customer row: historical revenue, profit, orders, dates, refunds, ltv, margin.

    Orders of ids missing from the customer table drop out; customers without
    orders get zeros and null dates. ``ltv`` is historical revenue. Internal
    customer columns such as ``_seq`` are kept, so rankings can break ties by
    customer row order.
    """
    totals = customer_order_totals(fact)
    joined = customers.join(totals, "customer_id", "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE)
    profit = F.coalesce(F.col("gross_profit"), F.lit(0)).cast(REVENUE)
    # Internal customer columns (the input position ``_seq`` and the like) pass through.
    order_position = [F.col(c) for c in customers.columns if c.startswith("_")]
    return joined.select(
        "customer_id", "signup_date", "acquisition_channel", "country",
        revenue.alias("revenue"),
        profit.alias("gross_profit"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "first_order_date", "last_order_date",
        F.coalesce(F.col("refunds"), F.lit(0)).cast(REFUND_AMOUNT).alias("refunds"),
        revenue.alias("ltv"),
        ratio(profit, revenue).alias("gross_margin"),
        *order_position,
    )


def signup_cohorts(customers: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, cohort_index, cohort_month)`` for customers with a signup date."""
    return (
        customers.filter(F.col("signup_date").isNotNull())
        .select(
            "customer_id",
            month_index("signup_date").alias("cohort_index"),
            month_label("signup_date", undated=None).alias("cohort_month"),
        )
        .distinct()
    )


def cohort_sizes(customers: DataFrame) -> DataFrame:
    """Distinct customer ids per signup month, buyers or not."""
    return (
        signup_cohorts(customers)
        .groupBy("cohort_month")
        .agg(F.count_distinct("customer_id").alias("cohort_size"))
    )


def customer_cohort_activity(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer and active cohort period: ``customer_id, cohort_month, period_number``.

    Orders are first reduced to distinct (customer, order month) pairs, then
    matched to the customer's signup cohort(s). Negative periods and undated
    orders are dropped.
    """
    active_months = (
        fact.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", month_index("order_date").alias("order_index"))
        .distinct()
    )
    return (
        active_months.join(signup_cohorts(customers), "customer_id")
        .select(
            "customer_id",
            "cohort_month",
            (F.col("order_index") - F.col("cohort_index")).cast("int").alias("period_number"),
        )
        .filter(F.col("period_number") >= 0)
    )


def cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Signup-month cohorts: active customers per calendar-month period, size and rate."""
    activity = customer_cohort_activity(fact, customers)
    cells = activity.groupBy("cohort_month", "period_number").agg(
        F.count_distinct("customer_id").alias("active_customers")
    )
    return cells.join(cohort_sizes(customers), "cohort_month").select(
        "cohort_month",
        "period_number",
        "active_customers",
        "cohort_size",
        ratio("active_customers", "cohort_size").alias("retention_rate"),
    )


PRODUCT_KEYS = ("product_id", "name", "category", "brand")


def product_profitability(fact: DataFrame) -> DataFrame:
    """Per sold, known, named product: units, revenue, profit, refunds, orders, margin, refund rate."""
    known = fact.filter(
        F.col("product_id").isNotNull() & F.col("name").isNotNull()
        & F.col("category").isNotNull() & F.col("brand").isNotNull()
    )
    agg = known.groupBy(*PRODUCT_KEYS).agg(
        F.sum("quantity").cast(UNITS).alias("units_sold"),
        F.sum("net_revenue").cast(REVENUE).alias("revenue"),
        _sum_or_zero("gross_profit", REVENUE).alias("gross_profit"),
        F.sum("refund_amount").cast(REFUND_AMOUNT).alias("refunds"),
        F.count(F.lit(1)).alias("orders"),
    )
    return agg.select(
        "*",
        ratio("gross_profit", "revenue").alias("gross_margin"),
        ratio("refunds", "revenue").alias("refund_rate"),
    )


def channel_buyer_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, profit and distinct buyers per (order month, acquisition channel).

    The fact is reduced to (customer, month) first; an id with two customer rows
    then counts twice in the sums, as each row is a customer record.
    """
    per_customer_month = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.col("order_month").alias("month"))
        .agg(F.sum("net_revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"))
    )
    channels = customers.select("customer_id", F.col("acquisition_channel").alias("channel"))
    return (
        per_customer_month.join(channels, "customer_id")
        .filter(F.col("channel").isNotNull())
        .groupBy("month", "channel")
        .agg(
            F.sum("revenue").cast(REVENUE).alias("revenue"),
            _sum_or_zero("gross_profit", REVENUE).alias("gross_profit"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def monthly_channel_spend(spend: DataFrame) -> DataFrame:
    """Spend per (spend month or 'NaT', channel), every booking counted."""
    return (
        spend.filter(F.col("channel").isNotNull())
        .groupBy(month_label("spend_date").alias("month"), "channel")
        .agg(F.sum("spend").cast(SPEND).alias("spend"))
    )


def monthly_channel_signups(customers: DataFrame) -> DataFrame:
    """Distinct new customer ids per (signup month or 'NaT', channel)."""
    return (
        customers.filter(F.col("acquisition_channel").isNotNull())
        .groupBy(month_label("signup_date").alias("month"), F.col("acquisition_channel").alias("channel"))
        .agg(F.count_distinct("customer_id").alias("new_customers"))
    )


def channel_revenue_and_spend(fact: DataFrame, customers: DataFrame, spend: DataFrame) -> DataFrame:
    """The three (month, channel) aggregates lined up by full outer joins; absent measures are 0."""
    combined = (
        channel_buyer_revenue(fact, customers)
        .join(monthly_channel_spend(spend), ["month", "channel"], "full")
        .join(monthly_channel_signups(customers), ["month", "channel"], "full")
    )
    return combined.select(
        "month",
        "channel",
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
        F.coalesce("gross_profit", F.lit(0)).cast(REVENUE).alias("gross_profit"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("spend", F.lit(0)).cast(SPEND).alias("spend"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
    )


def marketing_roi(fact: DataFrame, customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Per (month, channel): buyer revenue, profit, buyers, spend, sign-ups, ROAS and CAC."""
    return channel_revenue_and_spend(fact, customers, spend).select(
        "*",
        ratio("revenue", "spend").alias("roas"),
        ratio("spend", "new_customers").alias("cac"),
    )
