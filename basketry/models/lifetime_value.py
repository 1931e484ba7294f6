"""Predicted lifetime value: historical value plus the revenue expected next.

A regression learns how a customer's order history translates into net revenue
over the following horizon. Training uses a time split: features from orders
before ``latest order - horizon``, target the net revenue in the horizon after
it. The fitted model is then applied to features as of the latest order date,
giving the expected revenue over the next horizon, which is added to the
historical ``ltv`` of the customer_ltv mart.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.models.churn import order_history_features
from basketry.session import cut_lineage

HORIZON_DAYS = 365
FEATURES = (
    "recency_days", "tenure_days", "orders", "orders_30d", "orders_90d", "orders_180d",
    "log_gross_revenue", "average_order_value",
)


def _as_of(fact: DataFrame, days_back: int) -> DataFrame:
    end = fact.agg(F.max("order_date").alias("_end"))
    return end.select(
        (F.col("_end") - F.make_interval(days=F.lit(days_back))).alias("_cutoff"), "_end"
    )


def _with_defaults(df: DataFrame) -> DataFrame:
    return df.fillna(0.0, subset=[c for c in FEATURES if c not in ("recency_days", "tenure_days")]).fillna(
        {"recency_days": 9999.0, "tenure_days": 0.0}
    )


def predicted_ltv(fact: DataFrame, ltv: DataFrame, horizon_days: int = HORIZON_DAYS, seed: int = 5) -> DataFrame:
    """Per customer_ltv row: historical ltv, predicted revenue over the horizon, and their sum."""
    dated = fact.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    train_cut = _as_of(dated, horizon_days)
    train_features = order_history_features(dated, train_cut)
    target = (
        dated.crossJoin(F.broadcast(train_cut))
        .filter((F.col("order_date") >= F.col("_cutoff")) & (F.col("order_date") <= F.col("_end")))
        .groupBy("customer_id")
        .agg(F.sum("net_revenue").cast("double").alias("_target"))
    )
    train = _with_defaults(train_features.join(target, "customer_id", "left")).fillna({"_target": 0.0})
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    # The trees read the training set once per round, so it is kept.
    vectors = cut_lineage(assembler.transform(train))
    model = GBTRegressor(labelCol="_target", featuresCol="_features", maxIter=20, maxDepth=4, seed=seed).fit(vectors)
    now = _as_of(dated, -1)  # strictly after the latest order: every order counts
    current = order_history_features(dated, now).drop("_cutoff")
    scoring = _with_defaults(ltv.select("customer_id", "ltv").join(current, "customer_id", "left"))
    predicted = model.transform(assembler.transform(scoring))
    future = F.greatest(F.col("prediction"), F.lit(0.0))
    return predicted.select(
        "customer_id",
        F.col("ltv").cast("double").alias("historical_ltv"),
        future.alias("predicted_revenue"),
        (F.col("ltv").cast("double") + future).alias("predicted_ltv"),
        F.lit(horizon_days).alias("horizon_days"),
    )
