"""Which ads led to which orders: revenue shared among the ad touches before an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import month_label

#: A touch leads to an order at most so many days later.
REACH_DAYS = 30
#: Channel of orders without a touch.
UNTOUCHED = "none"


def next_orders(touches: DataFrame, orders: DataFrame, reach_days: int = REACH_DAYS) -> DataFrame:
    """The ``touches`` that lead to an order, with its ``order_id``.

    That order is the customer's first at or after the touch, the smaller id at the same
    moment, if it is at most ``reach_days`` times 24 hours later. ``touches`` has
    ``customer_id`` and ``touch_time``; ``orders`` has ``customer_id``, ``order_date``
    and ``order_id``. Rows without a customer or a time lead to nothing.

    Time is cut into blocks of ``reach_days``. An order stands in its own block and in the
    one before, so a touch finds every order within reach in its own block, and a customer
    with a large part of all orders is spread over many tasks.
    """

    def block(time: str):
        return F.floor(F.unix_date(F.to_date(time)) / reach_days)

    own = block("order_date")
    placed = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select(
        "customer_id", F.explode(F.array(own - 1, own)).alias("_block"), F.col("order_date").alias("_time"),
        F.struct(F.col("order_date").alias("time"), "order_id").alias("_order"),
    )
    seen = touches.where("customer_id IS NOT NULL AND touch_time IS NOT NULL").select(
        *touches.columns, block("touch_time").alias("_block"), F.col("touch_time").alias("_time")
    )
    # Backwards in time: the last order before a touch in this direction is the next one after it.
    backwards = Window.partitionBy("customer_id", "_block").orderBy(
        F.desc("_time"), F.desc_nulls_last("_order")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = seen.unionByName(placed, allowMissingColumns=True)
    joined = joined.withColumn("_next", F.last("_order", ignorenulls=True).over(backwards)).where("_order IS NULL")
    near = F.timestamp_diff("MICROSECOND", F.col("touch_time"), F.col("_next.time")) <= reach_days * 86_400_000_000
    return joined.where(near).select(*touches.columns, F.col("_next.order_id").alias("order_id"))


def multi_touch_attribution(orders: DataFrame, touches: DataFrame, reach_days: int = REACH_DAYS) -> DataFrame:
    """Attributed revenue, touches and their cost per month, channel and campaign.

    Each order's ``net_revenue`` is split equally among the touches that lead to it and
    counts in the order's month; without a touch it goes to the channel ``none``. Touches
    and cost count in the touch's month, whether an order followed or not. ``roas`` is
    null where nothing was spent. The attributed revenue adds up to that of all orders.

    ``orders`` is read twice; give it from storage.
    """
    led = next_orders(touches.select("customer_id", "touch_time", "channel", "campaign"), orders, reach_days)
    shared = orders.select("order_id", "order_month", "net_revenue").join(
        led.groupBy("order_id").agg(F.collect_list(F.struct("channel", "campaign")).alias("ads")), "order_id", "left"
    )
    share = F.col("net_revenue").cast("double") / F.greatest(F.size(F.coalesce("ads", F.array())), F.lit(1))
    revenue = shared.select(F.col("order_month").alias("month"), share.alias("share"), F.explode_outer("ads").alias("ad")).select(
        "month", F.coalesce("ad.channel", F.lit(UNTOUCHED)).alias("channel"), "ad.campaign",
        F.col("share").alias("revenue"), F.lit(0).alias("touches"), F.lit(0).cast("decimal(14,4)").alias("cost"),
    )
    spent = touches.select(
        month_label("touch_time").alias("month"), "channel", "campaign",
        F.lit(0.0).alias("revenue"), F.lit(1).alias("touches"), "cost",
    )
    totals = revenue.union(spent).groupBy("month", "channel", "campaign").agg(
        F.sum("revenue").alias("attributed_revenue"), F.sum("touches").alias("touches"),
        F.sum("cost").cast("decimal(38,4)").alias("cost"),
    )
    roas = F.when(F.col("cost") != 0, F.col("attributed_revenue") / F.col("cost").cast("double"))
    return totals.withColumn("roas", roas)
