"""When first-time buyers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import whole_days


def first_returns(orders: DataFrame) -> DataFrame:
    """``customer_id, first_order, days, returned`` of every customer with a dated order.

    ``days`` are whole days from the first order to the second or, if there is none yet,
    to the latest order of any customer.

    Orders are reduced to one row per customer and day before a customer's days come
    together, so their number is bounded by the calendar. Two orders on the first day are
    less than a day apart, whatever their times.
    """
    dated = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    by_day = dated.groupBy("customer_id", F.to_date("order_date").alias("day")).agg(
        F.min("order_date").alias("at"), F.count("*").alias("n")
    )
    firsts = by_day.groupBy("customer_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("at", "n"))), 1, 2).alias("days"), F.max("day").alias("last_day")
    )
    end = dated.agg(F.max("order_date").alias("end"))
    first, second = F.col("days")[0], F.try_element_at("days", F.lit(2))
    elapsed = F.when(first["n"] > 1, F.lit(0)).otherwise(whole_days(first["at"], F.coalesce(second["at"], F.col("end"))))
    return firsts.join(F.broadcast(end)).select(
        "customer_id", first["at"].alias("first_order"), elapsed.cast("int").alias("days"),
        ((first["n"] > 1) | second.isNotNull()).alias("returned"),
    )


def second_purchase_curve(orders: DataFrame) -> DataFrame:
    """Chance of a second order by whole days since the first, one row per day with second orders.

    Customers without a second order count as long as they have been watched
    (Kaplan-Meier), so recent buyers don't lower the curve. ``reordered_share`` is the
    share of buyers expected back by that day.

    ``orders`` has ``customer_id``, ``order_date`` and is read twice. Windows run over one
    row per day.
    """
    by_days = first_returns(orders).groupBy("days").agg(
        F.count("*").alias("customers"), F.count_if("returned").alias("second_orders")
    )
    later, earlier = Window.orderBy(F.desc("days")), Window.orderBy("days")
    chances = by_days.withColumn("at_risk", F.sum("customers").over(later)).where("second_orders > 0").withColumn(
        "repeat_chance", F.col("second_orders") / F.col("at_risk")
    )
    return chances.select(
        F.col("days").alias("day"), "at_risk", "second_orders", "repeat_chance",
        (1 - F.product(1 - F.col("repeat_chance")).over(earlier)).alias("reordered_share"),
    )
