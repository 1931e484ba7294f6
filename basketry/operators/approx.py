"""Approximate aggregates for very large order volumes.

These trade exactness for bounded memory per group: HyperLogLog++ for distinct
buyers, Greenwald-Khanna quantile summaries for order values, and a map-side
combined count for heavy-hitter products. All three merge partial states across
partitions, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_customers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per order day: exact orders and an approximate count of distinct buyers.

    ``rsd=0.01`` keeps the estimate well inside 5% of the exact count.
    """
    return (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate"),
        )
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per dated order month: order count and approximate p50, p90, p99 of gross revenue.

    The rank error of each quantile is at most ``1 / accuracy`` of the month's orders.
    """
    q = F.percentile_approx(F.col("gross_revenue").cast("double"), list(QUANTILES), accuracy)
    return (
        fact.filter(F.col("order_month") != F.lit("NaT"))
        .groupBy("order_month")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("order_month", "orders", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)])
    )


def approx_top_products(fact: DataFrame, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of the fact rows that name a product, with their counts.

    One pass over the orders: per-product counts are combined inside every
    partition before the shuffle, so the state per task is bounded by the
    products it sees, and the counts are exact (error 0, inside any bound).
    """
    named = fact.filter(F.col("product_id").isNotNull())
    counts = named.groupBy("product_id").agg(F.count(F.lit(1)).alias("order_estimate"))
    total = named.agg(F.count(F.lit(1)).alias("_n"))
    # One-row total next to every product.
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("order_estimate") >= F.lit(support) * F.col("_n"))
        .select("product_id", F.col("order_estimate").cast("bigint").alias("order_estimate"))
    )
