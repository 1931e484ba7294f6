"""Further reports over the clean tables and the fact: channels, refunds, payments,
calendars, categories, countries and cohorts.

Per-customer sequences (intervals between orders, first purchase month) are
computed at (customer, day) or (customer, month) grain first, so a single
customer who places a large share of all orders never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from basketry.functions.calendar import elapsed_days, month_index, month_label
from basketry.operators.facts import REVENUE
from basketry.operators.marts import SPEND, UNITS, cohort_sizes, ratio, signup_cohorts

AMOUNT = DecimalType(38, 4)


def _sum0(c: str, dtype: DecimalType):
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def channel_ltv_cac(ltv: DataFrame, spend: DataFrame) -> DataFrame:
    """Per acquisition channel: customers, buyers, total and mean LTV, all-time spend, CAC, LTV/spend."""
    value = ltv.groupBy(F.col("acquisition_channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") > 0).alias("buyers"),
        F.sum("ltv").alias("total_ltv"),
    )
    cost = spend.groupBy("channel").agg(F.sum("spend").alias("spend"))
    both = value.join(cost, "channel", "full").filter(F.col("channel").isNotNull())
    out = both.select(
        "channel",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("total_ltv", F.lit(0)).cast(REVENUE).alias("total_ltv"),
        F.coalesce("spend", F.lit(0)).cast(SPEND).alias("spend"),
    )
    return out.select(
        "channel", "customers", "buyers", "total_ltv",
        ratio("total_ltv", "customers").alias("average_ltv"),
        "spend",
        ratio("spend", "buyers").alias("cac"),
        ratio("total_ltv", "spend").alias("ltv_to_spend"),
    )


def refund_reason_summary(refunds: DataFrame, fact: DataFrame) -> DataFrame:
    """Refunds that reach revenue (their order is in the fact), per stated reason."""
    counted = refunds.join(fact.select("order_id"), "order_id", "left_semi")
    per_reason = counted.groupBy("reason").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
        F.count_distinct("order_id").alias("orders"),
    )
    total = counted.agg(F.sum("amount").alias("_total"))
    # One-row total next to every reason.
    return per_reason.crossJoin(F.broadcast(total)).select(
        "reason", "refunds", "amount", "orders", ratio("amount", "_total").alias("share")
    )


def repeat_purchase_intervals(fact: DataFrame) -> DataFrame:
    """For every order after a customer's first: the previous order and the gap in days.

    Orders are sequenced by (order_date, order_id) per exact customer id. Rows are
    numbered within (customer, day); the first order of a day looks up the last
    order of that customer's previous active day from a per-day summary. This
    keeps every window partition to one customer-day.
    """
    base = fact.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", "order_id", "order_date", F.to_date("order_date").alias("_day")
    )
    in_day = Window.partitionBy("customer_id", "_day").orderBy("order_date", "order_id")
    numbered = base.select(
        "*",
        F.row_number().over(in_day).alias("_n"),
        F.lag("order_id").over(in_day).alias("_prev_id"),
        F.lag("order_date").over(in_day).alias("_prev_date"),
    )
    day_last = base.groupBy("customer_id", "_day").agg(
        F.max(F.struct("order_date", "order_id")).alias("_last")
    )
    across_days = Window.partitionBy("customer_id").orderBy("_day")
    previous_day = day_last.select("customer_id", "_day", F.lag("_last").over(across_days).alias("_before"))
    firsts = (
        numbered.filter(F.col("_n") == 1)
        .join(previous_day, ["customer_id", "_day"])
        .select(
            "customer_id", "order_id", "order_date",
            F.col("_before.order_id").alias("_prev_id"), F.col("_before.order_date").alias("_prev_date"),
        )
    )
    rest = numbered.filter(F.col("_n") > 1).select("customer_id", "order_id", "order_date", "_prev_id", "_prev_date")
    return (
        firsts.unionByName(rest)
        .filter(F.col("_prev_id").isNotNull())
        .select(
            "customer_id",
            "order_id",
            F.col("_prev_id").alias("previous_order_id"),
            elapsed_days("_prev_date", "order_date").alias("gap_days"),
        )
    )


def discount_impact(fact: DataFrame) -> DataFrame:
    """Per order month ('NaT' included): list-price revenue, discount given, revenue after it, rate."""
    list_value = F.col("quantity") * F.col("unit_price")
    agg = fact.groupBy("order_month").agg(
        F.sum(list_value).cast(REVENUE).alias("list_revenue"),
        F.sum(list_value * F.col("discount_pct")).cast(REVENUE).alias("discount_amount"),
        F.sum("gross_revenue").cast(REVENUE).alias("gross_revenue"),
    )
    return agg.select("*", ratio("discount_amount", "list_revenue").alias("discount_rate"))


def top_products_by_month(fact: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by net revenue in each dated order month (ties by product id).

    The rank filter lets Spark keep only each partition's local top rows before
    the shuffle (window group limit), so a month's full product list is never
    sorted in one task.
    """
    per_product = (
        fact.filter(F.col("product_id").isNotNull() & (F.col("order_month") != F.lit("NaT")))
        # The name is determined by the product id; as a grouping key it keeps
        # the aggregate hash-based.
        .groupBy("order_month", "product_id", "name")
        .agg(
            F.sum("net_revenue").cast(REVENUE).alias("revenue"),
            F.sum("quantity").cast(UNITS).alias("units_sold"),
        )
    )
    w = Window.partitionBy("order_month").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("order_month", "rank", "product_id", "name", "revenue", "units_sold")


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Clean orders per month ('NaT' included) and status, cancelled ones too, with order value."""
    value = F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount_pct"))
    return orders.groupBy(month_label("order_date").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(value).cast(REVENUE).alias("order_value")
    )


def campaign_spend_monthly(spend: DataFrame) -> DataFrame:
    """Spend and bookings per month ('NaT' included), channel and campaign (null campaign is a group)."""
    return spend.groupBy(month_label("spend_date").alias("month"), "channel", "campaign").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("spend").cast(SPEND).alias("spend")
    )


def payment_reconciliation(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Per fact order: captured payments against gross revenue (unpaid, short, overpaid)."""
    per_order = (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(F.when(F.col("status") == "captured", F.col("amount"))).alias("_captured"),
            F.count_if(F.col("status") == "captured").alias("_n_captured"),
            F.count_if(F.col("status") == "failed").alias("_n_failed"),
        )
    )
    joined = fact.select("order_id", "gross_revenue").join(per_order, "order_id", "left")
    captured = F.coalesce("_captured", F.lit(0)).cast(AMOUNT)
    return joined.select(
        "order_id",
        "gross_revenue",
        captured.alias("captured_amount"),
        F.coalesce("_n_captured", F.lit(0)).cast("bigint").alias("captured_payments"),
        F.coalesce("_n_failed", F.lit(0)).cast("bigint").alias("failed_payments"),
        (captured - F.col("gross_revenue")).cast(REVENUE).alias("difference"),
    )


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payment attempts and amounts per month ('NaT' included), method, currency and status."""
    return payments.groupBy(month_label("payment_date").alias("month"), "payment_method", "currency", "status").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(AMOUNT).alias("amount")
    )


def orphan_references(
    orders: DataFrame, customers: DataFrame, products: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Identifiers that point to nothing in the clean tables, with how many rows carry each."""

    def orphans(src: DataFrame, table: str, column: str, target: DataFrame, target_key: str) -> DataFrame:
        # One aggregate of both sides, combined before the shuffle: no task sorts or holds either side whole.
        carried = src.select(F.col(column).alias("_value"), F.lit(1).cast("bigint").alias("_rows"), F.lit(False).alias("_known"))
        known = target.select(F.col(target_key).alias("_value"), F.lit(0).cast("bigint").alias("_rows"), F.lit(True).alias("_known"))
        counts = carried.union(known).where("_value IS NOT NULL").groupBy("_value").agg(
            F.sum("_rows").alias("rows"), F.max("_known").alias("_known")
        )
        return counts.where("NOT _known").select(
            F.lit(table).alias("source_table"), F.lit(column).alias("column_name"), F.col("_value").cast("string").alias("value"), "rows"
        )

    parts = [
        orphans(orders, "orders", "customer_id", customers, "customer_id"),
        orphans(orders, "orders", "product_id", products, "product_id"),
        orphans(payments, "payments", "order_id", orders, "order_id"),
        orphans(refunds, "refunds", "order_id", orders, "order_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekly_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue, profit, orders and buyers per Monday-to-Sunday week ('NaT' included)."""
    return fact.groupBy("order_week").agg(
        F.sum("net_revenue").cast(REVENUE).alias("revenue"),
        _sum0("gross_profit", REVENUE).alias("gross_profit"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def country_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue, orders and buyers per order month and shipping country as stored."""
    return fact.groupBy("order_month", "shipping_country").agg(
        F.sum("net_revenue").cast(REVENUE).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def category_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Units, revenue, profit, orders and margin per order month and (known) category."""
    agg = (
        fact.filter(F.col("category").isNotNull())
        .groupBy("order_month", "category")
        .agg(
            F.sum("quantity").cast(UNITS).alias("units_sold"),
            F.sum("net_revenue").cast(REVENUE).alias("revenue"),
            _sum0("gross_profit", REVENUE).alias("gross_profit"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    return agg.select("*", ratio("gross_profit", "revenue").alias("gross_margin"))


def new_vs_returning_revenue(fact: DataFrame) -> DataFrame:
    """Per month: buyers and revenue of customers in their first order month versus returning ones."""
    per_month = (
        fact.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_month")
        .agg(F.sum("net_revenue").alias("_revenue"))
    )
    # A customer has at most one row per calendar month here.
    first = Window.partitionBy("customer_id")
    tagged = per_month.withColumn("_new", F.col("order_month") == F.min("order_month").over(first))
    return tagged.groupBy("order_month").agg(
        F.count_if("_new").alias("new_customers"),
        F.count_if(~F.col("_new")).alias("returning_customers"),
        _sum0_when("_new", True).alias("new_revenue"),
        _sum0_when("_new", False).alias("returning_revenue"),
    )


def _sum0_when(flag: str, value: bool):
    cond = F.col(flag) if value else ~F.col(flag)
    return F.coalesce(F.sum(F.when(cond, F.col("_revenue"))), F.lit(0)).cast(REVENUE)


def cohort_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue per signup cohort and period, cumulative per cohort and per cohort member."""
    per_customer_month = (
        fact.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_index("order_date").alias("order_index"))
        .agg(F.sum("net_revenue").alias("_revenue"))
    )
    cells = (
        per_customer_month.join(signup_cohorts(customers), "customer_id")
        .select("cohort_month", (F.col("order_index") - F.col("cohort_index")).cast("int").alias("period_number"), "_revenue")
        .filter(F.col("period_number") >= 0)
        .groupBy("cohort_month", "period_number")
        .agg(F.sum("_revenue").cast(REVENUE).alias("revenue"))
    )
    running = Window.partitionBy("cohort_month").orderBy("period_number").rowsBetween(Window.unboundedPreceding, 0)
    with_sizes = cells.join(cohort_sizes(customers), "cohort_month")
    cumulative = F.sum("revenue").over(running).cast(REVENUE)
    return with_sizes.select(
        "cohort_month", "period_number", "revenue", cumulative.alias("cumulative_revenue"), "cohort_size"
    ).select("*", ratio("cumulative_revenue", "cohort_size").alias("revenue_per_member"))


__all__ = [
    "campaign_spend_monthly",
    "category_monthly_revenue",
    "channel_ltv_cac",
    "cohort_revenue",
    "country_monthly_revenue",
    "discount_impact",
    "new_vs_returning_revenue",
    "order_status_summary",
    "orphan_references",
    "payment_method_mix",
    "payment_reconciliation",
    "refund_reason_summary",
    "repeat_purchase_intervals",
    "top_products_by_month",
    "weekly_revenue",
    "refund_latency_by_reason",
    "customer_ltv_by_country",
    "channel_cohort_retention",
]


LATENCY_ACCURACY = 10_000


def refund_latency_by_reason(refunds: DataFrame, fact: DataFrame) -> DataFrame:
    """Per stated reason: refunds reaching revenue, and the days from order to refund.

    ``median_days`` and ``p90_days`` are approximate quantiles (rank error at most
    1 / 10,000 of the reason's dated refunds); ``refunds_before_order`` counts
    refunds dated before their order, a data problem worth chasing.
    """
    dated = refunds.join(fact.select("order_id", "order_date"), "order_id").select(
        "reason", "order_id", elapsed_days("order_date", "refund_date").alias("_days")
    )
    q = F.percentile_approx("_days", [0.5, 0.9], LATENCY_ACCURACY)
    return dated.groupBy("reason").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.count("_days").alias("dated_refunds"),
        q[0].alias("median_days"),
        q[1].alias("p90_days"),
        F.count_if(F.col("_days") < 0).alias("refunds_before_order"),
    )


def customer_ltv_by_country(ltv: DataFrame) -> DataFrame:
    """Per customer country: customers, buyers, repeat buyers, total and mean lifetime value, repeat rate."""
    agg = ltv.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") > 0).alias("buyers"),
        F.count_if(F.col("orders") > 1).alias("repeat_buyers"),
        F.sum("ltv").cast(REVENUE).alias("total_ltv"),
    )
    return agg.select(
        "*",
        ratio("total_ltv", "customers").alias("average_ltv"),
        ratio("repeat_buyers", "buyers").alias("repeat_purchase_rate"),
    )


def channel_cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Cohort retention split by acquisition channel: signup month and channel by calendar-month period."""
    cohorts = (
        customers.filter(F.col("signup_date").isNotNull())
        .select(
            "customer_id",
            F.col("acquisition_channel").alias("channel"),
            month_index("signup_date").alias("cohort_index"),
            month_label("signup_date", undated=None).alias("cohort_month"),
        )
        .distinct()
    )
    sizes = cohorts.groupBy("cohort_month", "channel").agg(F.count_distinct("customer_id").alias("cohort_size"))
    active_months = (
        fact.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", month_index("order_date").alias("order_index"))
        .distinct()
    )
    cells = (
        active_months.join(cohorts, "customer_id")
        .select("customer_id", "cohort_month", "channel", (F.col("order_index") - F.col("cohort_index")).cast("int").alias("period_number"))
        .filter(F.col("period_number") >= 0)
        .groupBy("cohort_month", "channel", "period_number")
        .agg(F.count_distinct("customer_id").alias("active_customers"))
    )
    return cells.join(sizes, ["cohort_month", "channel"]).select(
        "cohort_month", "channel", "period_number", "active_customers", "cohort_size",
        ratio("active_customers", "cohort_size").alias("retention_rate"),
    )
