"""RFM (recency, frequency, monetary) scoring and rule-based segments.

By default the scores follow the original warehouse: the most recent, most
frequent and highest-spending customers score **1**, while the segment rules
treat 4 and 5 as best, so "Champions" are in fact lapsed low spenders. That
inversion is kept for compatibility; ``best_is_high=True`` reverses every
ranking so the best customers score 5 and the segment names mean what they say.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.calendar import whole_days
from basketry.operators.ranking import quantile_score
from basketry.session import cut_lineage
from basketry.sources.raw import SEQ

NEVER_ORDERED_DAYS = 999


def segment_rule(r: Column, f: Column, m: Column, frequency: Column) -> Column:
    """Segment name from the three scores; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((f >= 4) & (m >= 3), "Loyal Customers")
        .when(m >= 4, "Big Spenders")
        .when((r <= 2) & (m >= 3), "At Risk")
        .when((r >= 4) & (frequency <= 1), "New Customers")
        .otherwise("Regular")
    )


def rfm_measures(ltv: DataFrame, reference_date: dt.datetime | None = None) -> DataFrame:
    """Recency in whole elapsed days, frequency and monetary per customer_ltv row.

    The reference date defaults to the latest last order plus one day; a
    customer who never ordered gets :data:`NEVER_ORDERED_DAYS`.
    """
    if reference_date is None:
        latest = ltv.agg(F.max("last_order_date").alias("_latest"))
        ref = latest.select((F.col("_latest") + F.expr("INTERVAL 1 DAY")).alias("_ref"))
        # One row, so broadcasting it is free whatever the table size.
        base = ltv.crossJoin(F.broadcast(ref))
    else:
        base = ltv.withColumn("_ref", F.lit(reference_date).cast("timestamp_ntz"))
    return base.select(
        "*",
        F.coalesce(whole_days("last_order_date", "_ref"), F.lit(NEVER_ORDERED_DAYS)).cast("bigint").alias("recency_days"),
        F.col("orders").cast("bigint").alias("frequency"),
        F.col("revenue").alias("monetary"),
    ).drop("_ref")


def rfm_segments(
    ltv: DataFrame,
    reference_date: dt.datetime | None = None,
    best_is_high: bool = False,
    order: str = SEQ,
) -> DataFrame:
    """RFM scores, their concatenation and a segment for every customer_ltv row.

    Each measure is scored over all rows with :func:`quantile_score`; ties go to
    the earlier customer row (``order``).
    """
    measures = rfm_measures(ltv, reference_date).select(
        "customer_id", "recency_days", "frequency", "monetary", "acquisition_channel", order
    )
    # The customer measures are read by every ranking, so they are stored once.
    scored = cut_lineage(measures)
    n = scored.count()
    # Default: recent, frequent and valuable rank first (score 1).
    for measure, descending, name in (
        ("recency_days", best_is_high, "r_score"), ("frequency", not best_is_high, "f_score"), ("monetary", not best_is_high, "m_score")
    ):
        scored = quantile_score(scored, measure, order, descending, name, total=n)
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_score"),
        segment_rule(r, f, m, F.col("frequency")).alias("segment"),
        "acquisition_channel",
        order,
    )


def monetary_score(ltv: DataFrame, order: str = SEQ) -> DataFrame:
    """Monetary rank and score alone: the highest spender has rank 1 and scores 1."""
    base = ltv.select("customer_id", F.col("revenue").alias("monetary"), order)
    return quantile_score(
        base, "monetary", order, descending=True, name="m_score", rank_name="rank"
    ).select("customer_id", "monetary", "rank", "m_score", order)
