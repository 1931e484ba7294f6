"""Written findings and recommendations, built as small DataFrames.

Each finding is one row ``(position, topic, subject, value, finding)`` derived
from a one-row analytic; the sentence is assembled with ``concat`` and
``format_number`` on the executors, like any other column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import percent, title_words

TOPIC_ORDER = ("monthly_change", "best_channel", "revenue_concentration", "lowest_margin_product", "repeat_purchase")

RECOMMENDATION_ACTIONS = {
    "Retention": "Write to first-time buyers while their order is fresh and give them a reason to place another.",
    "Marketing ROI": "Shift part of the advertising budget to this channel and check next month that its return holds.",
    "Gross Margin": "Go through this product's discounts and purchase price, and reprice it if neither can change.",
    "Executive KPI": "Put margin beside revenue in every report, so that sales won by discounts are seen as such.",
}


def _or_na(c: Column) -> Column:
    return F.coalesce(c, F.lit("n/a"))


def _finding(df: DataFrame, topic: str, subject: Column, value: Column, sentence: Column) -> DataFrame:
    return df.select(
        F.lit(TOPIC_ORDER.index(topic)).alias("_order"),
        F.lit(topic).alias("topic"),
        subject.cast("string").alias("subject"),
        value.cast("double").alias("value"),
        sentence.alias("finding"),
    )


def business_findings(
    latest_change: DataFrame,
    channel_ranking: DataFrame,
    concentration: DataFrame,
    lowest_margin: DataFrame,
    kpis: DataFrame,
) -> DataFrame:
    """Three to five ordered findings about growth, channels, concentration, margin and repeats.

    Optional findings (latest month change, best channel, lowest-margin product)
    are absent when their input has no row. Percentages show one decimal and
    ROAS two.
    """
    parts = [
        _finding(
            latest_change, "monthly_change", F.col("month"), F.col("revenue_mom_change"),
            F.concat(
                F.lit("Against the month before, "), F.col("month"), F.lit(" shows a revenue change of "),
                _or_na(percent(F.col("revenue_mom_change"))), F.lit(", with "),
                _or_na(percent(F.col("gross_margin"))), F.lit(" of sales left as gross profit."),
            ),
        ),
        _finding(
            channel_ranking.filter((F.col("rank") == 1) & F.col("mean_roas").isNotNull()),
            "best_channel", title_words("channel"), F.col("mean_roas"),
            F.concat(
                F.lit("No channel returns more per unit spent than "), title_words("channel"), F.lit(": "),
                F.format_number("mean_roas", 2), F.lit(" in an average month."),
            ),
        ),
        _finding(
            concentration, "revenue_concentration", F.lit(None), F.col("share"),
            F.concat(F.lit("One customer in five, the biggest spenders, accounts for "), _or_na(percent(F.col("share"))), F.lit(" of sales.")),
        ),
        _finding(
            lowest_margin, "lowest_margin_product", F.col("product_id"), F.col("gross_margin"),
            F.concat(
                F.lit("Nothing on sale earns less than "), _or_na(F.col("name")), F.lit(" ("), F.col("product_id"),
                F.lit(", category "), _or_na(title_words("category")), F.lit("): its gross margin is "),
                _or_na(percent(F.col("gross_margin"))), F.lit("."),
            ),
        ),
        _finding(
            kpis, "repeat_purchase", F.lit(None), F.col("repeat_purchase_rate"),
            F.concat(
                F.lit("Of all buyers, "), percent(F.col("repeat_purchase_rate")), F.lit(" have ordered more than once."),
            ),
        ),
    ]
    unioned = reduce(DataFrame.unionByName, parts)
    # At most five rows.
    w = Window.orderBy("_order")
    return unioned.select(F.row_number().over(w).cast("int").alias("position"), "topic", "subject", "value", "finding")


def recommendations(
    findings: DataFrame, channel_ranking: DataFrame, lowest_margin: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Four recommendations (retention, marketing, margin, executive), each with its fact and action."""
    repeat = findings.filter(F.col("topic") == "repeat_purchase").select(
        F.col("value").alias("_repeat_value"), F.col("finding").alias("_repeat_finding")
    )
    best = channel_ranking.filter((F.col("rank") == 1) & F.col("mean_roas").isNotNull()).select(
        F.col("channel").alias("_channel"), F.col("mean_roas").alias("_roas")
    )
    weakest = lowest_margin.select(F.col("name").alias("_name"), F.col("gross_margin").alias("_margin"))
    k = kpis.select(F.col("revenue").alias("_revenue"), F.col("gross_margin").alias("_kpi_margin"))
    # Every side has at most one row; left joins on a constant keep the KPI row when others are empty.
    base = k.join(repeat, F.lit(True), "left").join(best, F.lit(True), "left").join(weakest, F.lit(True), "left")
    rows = F.array(
        F.struct(
            F.lit(1).alias("position"), F.lit("Retention").alias("area"),
            F.col("_repeat_value").alias("value"), F.col("_repeat_finding").alias("finding"),
            F.lit(RECOMMENDATION_ACTIONS["Retention"]).alias("action"),
        ),
        F.struct(
            F.lit(2).alias("position"), F.lit("Marketing ROI").alias("area"), F.col("_roas").alias("value"),
            F.when(
                F.col("_channel").isNotNull(),
                F.concat(F.lit("Each unit spent on "), title_words("_channel"), F.lit(" brings in "), F.format_number("_roas", 2), F.lit(".")),
            ).otherwise(F.lit("Spending can't be compared with sales for any channel so far.")).alias("finding"),
            F.lit(RECOMMENDATION_ACTIONS["Marketing ROI"]).alias("action"),
        ),
        F.struct(
            F.lit(3).alias("position"), F.lit("Gross Margin").alias("area"), F.col("_margin").alias("value"),
            F.when(
                F.col("_margin").isNotNull() | F.col("_name").isNotNull(),
                F.concat(F.lit("Of what "), _or_na(F.col("_name")), F.lit(" sells for, "), _or_na(percent(F.col("_margin"))), F.lit(" is gross profit.")),
            ).otherwise(F.lit("There are no sales to compare.")).alias("finding"),
            F.lit(RECOMMENDATION_ACTIONS["Gross Margin"]).alias("action"),
        ),
        F.struct(
            F.lit(4).alias("position"), F.lit("Executive KPI").alias("area"),
            F.col("_revenue").cast("double").alias("value"),
            F.concat(
                F.lit("Sales to date: $"), F.format_number(F.col("_revenue").cast("double"), 0), F.lit(", gross margin "),
                percent(F.col("_kpi_margin")), F.lit("."),
            ).alias("finding"),
            F.lit(RECOMMENDATION_ACTIONS["Executive KPI"]).alias("action"),
        ),
    )
    return base.select(F.inline(rows)).select(
        F.col("position").cast("int").alias("position"), "area", F.col("value").cast("double").alias("value"), "finding", "action"
    )
