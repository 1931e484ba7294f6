"""Churn propensity: the chance that a customer places no order in the next 90 days.

The model is trained on the shop's own history with a time split: the cutoff is
the latest order date minus the horizon. Features come only from customer
attributes and orders dated before the cutoff; the label says whether the
customer ordered between the cutoff and the end of the horizon. Features are
per-customer aggregates (partial aggregation handles customers with very many
orders), and the classifier is Spark MLlib's gradient-boosted trees, trained
and applied on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import elapsed_days
from basketry.sources.raw import SEQ
from basketry.session import cut_lineage

HORIZON_DAYS = 90

NUMERIC_FEATURES = (
    "recency_days", "tenure_days", "orders", "orders_30d", "orders_90d", "orders_180d",
    "log_gross_revenue", "average_order_value", "days_since_signup",
)


def _cutoff(fact: DataFrame, horizon_days: int) -> DataFrame:
    """One row: the latest order date minus the horizon, and the horizon's end."""
    return fact.agg(F.max("order_date").alias("_end")).select(
        (F.col("_end") - F.make_interval(days=F.lit(horizon_days))).alias("_cutoff"), "_end"
    )


def _first_customer_rows(customers: DataFrame) -> DataFrame:
    """One customer row per exact id: the earliest row in file order."""
    if SEQ in customers.columns:
        w = Window.partitionBy("customer_id").orderBy(SEQ)
        firsts = customers.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1)
    else:
        firsts = customers.dropDuplicates(["customer_id"])
    return firsts.select("customer_id", "signup_date", "acquisition_channel")


def order_history_features(fact: DataFrame, as_of: DataFrame) -> DataFrame:
    """Per customer id, aggregates of the orders dated strictly before ``as_of._cutoff``."""
    before = fact.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()).crossJoin(
        F.broadcast(as_of.select("_cutoff"))
    ).filter(F.col("order_date") < F.col("_cutoff"))
    age = elapsed_days("order_date", "_cutoff")
    return before.groupBy("customer_id").agg(
        F.first("_cutoff").alias("_cutoff"),
        F.min(age).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.count_if(age <= 30).cast("double").alias("orders_30d"),
        F.count_if(age <= 90).cast("double").alias("orders_90d"),
        F.count_if(age <= 180).cast("double").alias("orders_180d"),
        F.sum("gross_revenue").cast("double").alias("_gross"),
    ).select(
        "*",
        F.log1p(F.greatest(F.col("_gross"), F.lit(0.0))).alias("log_gross_revenue"),
        (F.col("_gross") / F.col("orders")).alias("average_order_value"),
    ).drop("_gross")


def churn_training_set(fact: DataFrame, customers: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Customers with an order before the cutoff, their features and their churn label."""
    as_of = _cutoff(fact, horizon_days)
    features = order_history_features(fact, as_of)
    later = (
        fact.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .crossJoin(F.broadcast(as_of))
        .filter((F.col("order_date") >= F.col("_cutoff")) & (F.col("order_date") <= F.col("_end")))
        .select("customer_id")
        .distinct()
        .withColumn("_active", F.lit(True))
    )
    base = _first_customer_rows(customers).join(features, "customer_id").join(later, "customer_id", "left")
    return base.select(
        "customer_id",
        F.coalesce("acquisition_channel", F.lit("unknown")).alias("acquisition_channel"),
        *[c for c in NUMERIC_FEATURES if c != "days_since_signup"],
        F.coalesce(elapsed_days("signup_date", "_cutoff"), F.lit(-1.0)).alias("days_since_signup"),
        F.when(F.col("_active"), 0).otherwise(1).cast("int").alias("label"),
    )


def churn_propensity(
    fact: DataFrame, customers: DataFrame, horizon_days: int = HORIZON_DAYS, seed: int = 11
) -> DataFrame:
    """``customer_id, label, churn_probability`` for customers active before the cutoff."""
    # Fitting reads the training set several times (indexer, trees), so it is kept.
    data = cut_lineage(churn_training_set(fact, customers, horizon_days))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="acquisition_channel", outputCol="_channel_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_channel_index"], outputCols=["_channel"], handleInvalid="keep"),
            VectorAssembler(inputCols=list(NUMERIC_FEATURES) + ["_channel"], outputCol="_features", handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="_features", maxIter=20, maxDepth=4, seed=seed),
        ]
    )
    model = pipeline.fit(data)
    scored = model.transform(data)
    return scored.select(
        "customer_id",
        "label",
        vector_to_array("probability")[1].alias("churn_probability"),
    )
