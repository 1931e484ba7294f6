"""The order-level fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from basketry.functions.calendar import month_label, week_label
from basketry.operators.cleaning import CANCELLED

REFUND_AMOUNT = DecimalType(38, 4)
REVENUE = DecimalType(38, 11)
COGS = DecimalType(38, 7)

PRODUCT_COLUMNS = ("sku", "name", "category", "brand", "unit_cost")


def refund_totals(refunds: DataFrame) -> DataFrame:
    """Total clean refund amount per order id (refunds of null orders dropped)."""
    return (
        refunds.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("amount").alias("refund_amount"))
    )


def order_values(df: DataFrame) -> DataFrame:
    """Add exact ``gross_revenue = quantity * unit_price * (1 - discount_pct)``."""
    return df.withColumn(
        "gross_revenue",
        (F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount_pct"))).cast(REVENUE),
    )


def order_revenue(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """The fact's orders with their revenue alone, for results that need no product.

    ``order_id, customer_id, order_date, order_month, gross_revenue, refund_amount,
    net_revenue``; rows and values are those of ``fact_order_lines``.
    """
    live = order_values(orders.filter(F.col("status") != F.lit(CANCELLED)))
    refund = F.coalesce(F.col("refund_amount"), F.lit(0))
    return live.join(refund_totals(refunds), "order_id", "left").select(
        "order_id", "customer_id", "order_date", month_label("order_date").alias("order_month"), "gross_revenue",
        refund.cast(REFUND_AMOUNT).alias("refund_amount"), (F.col("gross_revenue") - refund).cast(REVENUE).alias("net_revenue"),
    )


def fact_order_lines(orders: DataFrame, products: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per clean, non-cancelled order with product, refunds, revenue, cost and profit.

    Only the exact status ``cancelled`` is excluded. Product columns are null for
    an unknown product (and so are ``cogs`` and ``gross_profit``). Refunds are
    summed per order, uncapped; an order without refunds has 0. All money is
    exact decimal, so sums agree to the last digit whatever the partitioning.

    Both joins are left equi-joins whose strategy is left to adaptive execution:
    products and refund totals are broadcast while they are small and sort-merge
    joined once they grow. Give ``products`` from storage: the orders of a popular
    product can then be split over several tasks.
    """
    live = orders.filter(F.col("status") != F.lit(CANCELLED))
    catalog = products.select("product_id", *PRODUCT_COLUMNS)
    joined = live.join(catalog, "product_id", "left").join(refund_totals(refunds), "order_id", "left")
    # Exact products: (12,3) * (14,4) * (8,4) has scale 11 and needs at most 36 digits.
    gross = F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount_pct"))
    cogs = F.col("quantity") * F.col("unit_cost")
    refund = F.coalesce(F.col("refund_amount"), F.lit(0))
    return joined.select(
        "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "discount_pct",
        "shipping_country", "status", *PRODUCT_COLUMNS,
        refund.cast(REFUND_AMOUNT).alias("refund_amount"),
        gross.cast(REVENUE).alias("gross_revenue"),
        cogs.cast(COGS).alias("cogs"),
        (gross - cogs).cast(REVENUE).alias("gross_profit"),
        (gross - refund).cast(REVENUE).alias("net_revenue"),
        month_label("order_date").alias("order_month"),
        week_label("order_date").alias("order_week"),
    )
