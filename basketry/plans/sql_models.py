"""The SQL layer: raw, staging and analytics views, and seven SQL models over them.

Spark temporary views have no schema qualifier, so the three namespaces are view
name prefixes: ``raw_<table>``, ``staging_<model>`` and ``analytics_<model>``.
The models are plain Spark SQL files beside this module; Catalyst plans them
exactly like the DataFrame operators.

The analytics namespace also exposes the three intermediates the mart models
read: ``analytics_customer_cohorts`` (customer, cohort month, period and cohort
size, one row per active customer and period), ``analytics_channel_revenue_and_spend``
(the measures of marketing ROI before its ratios) and
``analytics_customer_rfm_scores`` (the scored customers of the RFM mart).
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import marts, publish
from basketry.plans.warehouse import Warehouse
from basketry.sources.raw import TABLES, read_raw_table

SQL_DIR = Path(__file__).with_name("sql")

# Model name -> (view namespace, SQL file).
MODELS = {
    "stg_orders": ("staging", "stg_orders.sql"),
    "stg_customers": ("staging", "stg_customers.sql"),
    "mart_daily_revenue": ("analytics", "mart_daily_revenue.sql"),
    "mart_customer_ltv": ("analytics", "mart_customer_ltv.sql"),
    "mart_cohort_retention": ("analytics", "mart_cohort_retention.sql"),
    "mart_marketing_roi": ("analytics", "mart_marketing_roi.sql"),
    "mart_rfm_segments": ("analytics", "mart_rfm_segments.sql"),
}


def model_sql(model: str) -> str:
    """The SQL text of a model."""
    return (SQL_DIR / MODELS[model][1]).read_text()


def view_name(namespace: str, name: str) -> str:
    return f"{namespace}_{name}"


def customer_cohorts(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Active (customer, cohort month, period) rows with their cohort's size."""
    activity = marts.customer_cohort_activity(fact, customers)
    return activity.join(marts.cohort_sizes(customers), "cohort_month").select(
        "customer_id", "cohort_month", "period_number", "cohort_size"
    )


def _as_stored(table: str) -> Callable[[Warehouse], DataFrame]:
    # The models see 'NA' and 'N/A' as text, not as missing cells.
    return lambda wh: read_raw_table(wh.spark, replace(wh.source, missing_tokens=()), table)


# View name -> the rows behind it.
VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {view_name("raw", t): _as_stored(t) for t in TABLES} | {
    view_name("analytics", "fact_order_lines"): lambda wh: wh.table("fact_order_lines"),
    view_name("analytics", "customer_cohorts"): lambda wh: customer_cohorts(
        wh.table("fact_order_lines"), wh.table("clean_customers")),
    view_name("analytics", "channel_revenue_and_spend"): lambda wh: wh.table("channel_revenue_and_spend"),
    view_name("analytics", "customer_rfm_scores"): lambda wh: wh.table("rfm_segments"),
}


def register_view(wh: Warehouse, name: str) -> None:
    publish(VIEWS[name](wh)).createOrReplaceTempView(name)


def register_reads(wh: Warehouse, model: str) -> None:
    """Register the views that a model's SQL names, other models included, and no more."""
    names = set(re.findall(r"\w+", model_sql(model)))
    for view in VIEWS:
        if view in names:
            register_view(wh, view)
    for other, (namespace, _) in MODELS.items():
        if view_name(namespace, other) in names:
            register_reads(wh, other)
            run_model(wh.spark, other)


def run_model(spark: SparkSession, model: str) -> DataFrame:
    """Run one model and register it as a view in its namespace."""
    namespace, _ = MODELS[model]
    df = spark.sql(model_sql(model))
    df.createOrReplaceTempView(view_name(namespace, model))
    return df


def sql_model(spark: SparkSession, raw_dir: str, model: str, **options) -> DataFrame:
    """Register the views one model needs over ``raw_dir`` and return the model's rows."""
    register_reads(Warehouse(spark, raw_dir, **options), model)
    return run_model(spark, model)


def sql_models_build(spark: SparkSession, raw_dir: str, **options) -> DataFrame:
    """Register raw, staging and analytics views for all seven models; row count per model."""
    wh = Warehouse(spark, raw_dir, **options)
    wh.share(["fact_order_lines", "channel_revenue_and_spend", "rfm_segments"])
    for view in VIEWS:
        register_view(wh, view)
    counted = None
    for model in MODELS:
        df = run_model(spark, model)
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(model).alias("model"), "row_count")
        counted = part if counted is None else counted.unionByName(part)
    return counted
