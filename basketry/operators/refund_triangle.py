"""How refunds reduce a month's revenue in the months that follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import month_index, month_label
from basketry.operators.cleaning import CANCELLED
from basketry.operators.facts import REFUND_AMOUNT, REVENUE, order_values


def refund_development(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunds per order month and months after it, with what they leave of its revenue.

    ``orders`` and ``refunds`` are clean; cancelled and undated orders are left out. A
    refund without a date, or dated before its order's month, counts in month 0, which
    every order month has. Later months appear if they have a refund. In an order month's
    last row, ``net_revenue`` is that of its orders after all refunds.

    An order's refunds are summed per refund month before they are joined to it.
    """
    monthly = refunds.where("order_id IS NOT NULL").groupBy("order_id", month_index("refund_date").alias("month")).agg(
        F.count("*").alias("refunds"), F.sum("amount").alias("amount")
    )
    per_order = monthly.groupBy("order_id").agg(F.collect_list(F.struct("month", "refunds", "amount")).alias("cells"))
    dated = order_values(orders.where((F.col("status") != CANCELLED) & F.col("order_date").isNotNull()))
    joined = dated.select(
        "order_id", month_label("order_date").alias("order_month"), month_index("order_date").alias("ordered"), "gross_revenue"
    ).join(per_order, "order_id", "left")
    cells = joined.select("order_month", F.explode(F.concat(
        # Carries the order's revenue and makes sure that month 0 exists.
        F.array(F.struct(
            F.lit(0).alias("after"), F.lit(0).cast("bigint").alias("refunds"), F.lit(0).cast(REFUND_AMOUNT).alias("amount"),
            F.col("gross_revenue").alias("gross"),
        )),
        F.transform(F.coalesce("cells", F.array()), lambda c: F.struct(
            F.greatest(F.coalesce(c["month"] - F.col("ordered"), F.lit(0)), F.lit(0)).alias("after"), c["refunds"].alias("refunds"),
            c["amount"].cast(REFUND_AMOUNT).alias("amount"), F.lit(0).cast(REVENUE).alias("gross"),
        )),
    )).alias("c"))
    totals = cells.groupBy("order_month", F.col("c.after").alias("months_after")).agg(
        F.sum("c.refunds").alias("refunds"), F.sum("c.amount").cast(REFUND_AMOUNT).alias("refund_amount"), F.sum("c.gross").alias("gross")
    )
    month = Window.partitionBy("order_month")
    so_far = F.sum("refund_amount").over(month.orderBy("months_after")).cast(REFUND_AMOUNT)
    out = totals.withColumn("cumulative_refunds", so_far).withColumn("gross", F.sum("gross").over(month).cast(REVENUE))
    return out.select(
        "order_month", "months_after", "refunds", "refund_amount", "cumulative_refunds",
        (F.col("gross") - F.col("cumulative_refunds")).cast(REVENUE).alias("net_revenue"),
        F.when(F.col("gross") != 0, F.col("cumulative_refunds").cast("double") / F.col("gross").cast("double")).alias("refund_share"),
    )
