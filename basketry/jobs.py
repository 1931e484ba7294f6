"""One entry point per published result: ``job(spark, raw_dir) -> DataFrame``.

``raw_dir`` is the folder holding the six raw exports (``shop_orders`` ...).
Jobs whose purpose includes writing a table write it below the session's shared
checkpoint folder (see :mod:`basketry.session`) and return the written rows, so
the result a caller sees is exactly what was stored. Everything else is lazy:
the caller's action runs the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.parsing import blank_missing, normalize_label, parse_decimal, parse_timestamp
from basketry.operators import analytics, approx, attribution, backtest, baskets, capture_latency, payback, publish, quality
from basketry.operators import refund_triangle, reports, repurchase
from basketry.operators.cleaning import CANCELLED, DEFAULT_ORDER_STATUS, DISCOUNT, MONEY, QUANTITY, clean_ad_touches
from basketry.operators.dedupe import keep_first
from basketry.operators.marts import customer_ltv
from basketry.plans import batch, sql_models
from basketry.plans.warehouse import Warehouse
from basketry.session import output_root, stored
from basketry.sources.raw import SEQ, RawSource, load_raw_tables, raw_row_counts, read_raw_table
from basketry.sources.sinks import read_table, write_json_records, write_table


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's output folder and return the stored rows."""
    path = f"{output_root(spark, name)}/{name}"
    write_table(df, path)
    return read_table(spark, path)


def _as_stored(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return read_raw_table(spark, RawSource(raw_dir, missing_tokens=()), table)


# ---- sources and single-column operators -----------------------------------------


def load_raw_tables_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read and validate the six raw tables; rows per table, repeats included."""
    return raw_row_counts(load_raw_tables(spark, raw_dir))


def dedupe_keep_first_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The first raw customer row per exact raw customer id, in file order, unchanged."""
    return publish(keep_first(_as_stored(spark, raw_dir, "customers"), ["customer_id"]))


def coerce_timestamps_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw order row's date text and its parsed timestamp (null when unparseable)."""
    raw = _as_stored(spark, raw_dir, "orders")
    return raw.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("order_date").alias("order_date_raw"),
        parse_timestamp(blank_missing("order_date")).alias("order_date"),
    )


def coerce_numerics_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw order row's quantity, price and discount as decimals, bad or missing as 0."""
    raw = read_raw_table(spark, raw_dir, "orders")
    return raw.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        parse_decimal("quantity", *QUANTITY, label="orders.quantity").alias("quantity"),
        parse_decimal("unit_price", *MONEY, label="orders.unit_price").alias("unit_price"),
        parse_decimal("discount_pct", *DISCOUNT, label="orders.discount_pct").alias("discount_pct"),
    )


def normalize_labels_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw order row's status text and its normalised label."""
    raw = _as_stored(spark, raw_dir, "orders")
    return raw.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("status").alias("status_raw"),
        normalize_label(blank_missing("status"), DEFAULT_ORDER_STATUS, "lower").alias("status"),
    )


# ---- cleaning --------------------------------------------------------------------


def _clean_job(result: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        wh = Warehouse(spark, raw_dir)
        return wh.materialize(result, f"{output_root(spark, result)}/{result}")

    job.__name__ = f"{result}_job"
    job.__doc__ = f"Build ``{result}``, write it, and return the written rows."
    return job


clean_customers_job = _clean_job("clean_customers")
clean_products_job = _clean_job("clean_products")
clean_orders_job = _clean_job("clean_orders")
clean_payments_job = _clean_job("clean_payments")
clean_refunds_job = _clean_job("clean_refunds")
clean_marketing_spend_job = _clean_job("clean_marketing_spend")


def clean_all_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean and write all six tables; row count per clean table."""
    return batch.clean_all_run(spark, raw_dir, output_root(spark, "clean_all"))


# ---- fact, marts and analytics ------------------------------------------------------


def fact_order_lines_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the order-level fact, write it, and return the written rows."""
    return publish(_written(spark, Warehouse(spark, raw_dir).table("fact_order_lines"), "fact_order_lines"))


def _warehouse_job(result: str, doc: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return Warehouse(spark, raw_dir).result(result)

    job.__name__ = f"{result}_job"
    job.__doc__ = doc
    return job


daily_revenue_job = _warehouse_job("daily_revenue", "Net revenue, profit, orders, buyers, units and refunds per order day.")
customer_ltv_job = _warehouse_job("customer_ltv", "Historical lifetime value per clean customer row.")
cohort_retention_job = _warehouse_job("cohort_retention", "Signup-month cohort retention by calendar-month period.")
product_profitability_job = _warehouse_job("product_profitability", "Units, revenue, profit, refunds and margins per sold product.")
marketing_roi_job = _warehouse_job("marketing_roi", "Revenue, buyers, spend, sign-ups, ROAS and CAC per month and channel.")
rfm_segments_job = _warehouse_job("rfm_segments", "RFM scores and segments with the original inverted scoring.")
rfm_segments_best_high_job = _warehouse_job("rfm_segments_best_high", "RFM scores and segments where the best customers score 5.")
kpi_summary_job = _warehouse_job("kpi_summary", "One row of eleven headline KPIs.")
monthly_growth_job = _warehouse_job("monthly_growth", "Monthly revenue and profit with month-over-month change.")
rfm_segment_summary_job = _warehouse_job("rfm_segment_summary", "Customers and revenue per RFM segment.")
revenue_forecast_job = _warehouse_job("revenue_forecast", "Flat 14-day forecast from the mean of the last 14 revenue days.")
latest_month_change_job = _warehouse_job("latest_month_change", "The latest month's revenue change and margin.")
channel_roas_ranking_job = _warehouse_job("channel_roas_ranking", "Channels ranked by unweighted mean monthly ROAS.")
revenue_concentration_job = _warehouse_job("revenue_concentration", "Share of revenue held by the top fifth of customers.")
lowest_margin_product_job = _warehouse_job("lowest_margin_product", "The sold product with the lowest gross margin.")
business_findings_job = _warehouse_job("business_findings", "Three to five ordered findings with readable sentences.")
recommendations_job = _warehouse_job("recommendations", "Four recommendations with their findings and actions.")


def quantile_score_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monetary rank and 1-5 quantile score per customer_ltv row; the top spender scores 1."""
    from basketry.operators.rfm import monetary_score

    scores = monetary_score(Warehouse(spark, raw_dir).table("customer_ltv"))
    return publish(scores.orderBy(SEQ))


def cohort_matrix_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cohorts by period matrix of retention rates, empty cells 0."""
    return analytics.cohort_matrix(stored(Warehouse(spark, raw_dir).table("cohort_retention"), "cohort-retention"))


def trailing_revenue_average_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per revenue day, the mean revenue of that day and the 13 previous revenue days."""
    return analytics.trailing_revenue_average(Warehouse(spark, raw_dir).table("daily_revenue"))


# ---- approximate aggregates ---------------------------------------------------------


def approx_daily_customers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact orders and approximate distinct buyers per order day."""
    return approx.approx_daily_customers(Warehouse(spark, raw_dir).table("fact_order_lines"))


def approx_order_value_quantiles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 order gross revenue per order month."""
    return approx.approx_order_value_quantiles(Warehouse(spark, raw_dir).table("fact_order_lines"))


def approx_top_products_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products on at least 1% of orders, with their order counts, in one pass."""
    return approx.approx_top_products(Warehouse(spark, raw_dir).table("fact_order_lines"))


# ---- further reports ----------------------------------------------------------------


def _fact_report(fn):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return fn(Warehouse(spark, raw_dir).table("fact_order_lines"))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


repeat_purchase_intervals_job = _fact_report(reports.repeat_purchase_intervals)
discount_impact_job = _fact_report(reports.discount_impact)
top_products_by_month_job = _fact_report(reports.top_products_by_month)
weekly_revenue_job = _fact_report(reports.weekly_revenue)
country_monthly_revenue_job = _fact_report(reports.country_monthly_revenue)
category_monthly_revenue_job = _fact_report(reports.category_monthly_revenue)
new_vs_returning_revenue_job = _fact_report(reports.new_vs_returning_revenue)


def channel_ltv_cac_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, buyers, lifetime value, spend, CAC and LTV-to-spend per acquisition channel."""
    wh = Warehouse(spark, raw_dir)
    return reports.channel_ltv_cac(wh.table("customer_ltv"), wh.table("clean_marketing_spend"))


def refund_reason_summary_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refund count, amount, orders and share per stated reason."""
    wh = Warehouse(spark, raw_dir)
    return reports.refund_reason_summary(wh.table("clean_refunds"), wh.table("fact_order_lines"))


def order_status_summary_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean orders and order value per month and status."""
    return reports.order_status_summary(Warehouse(spark, raw_dir).table("clean_orders"))


def campaign_spend_monthly_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spend and bookings per month, channel and campaign."""
    return reports.campaign_spend_monthly(Warehouse(spark, raw_dir).table("clean_marketing_spend"))


def payment_reconciliation_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Captured payments against gross revenue per fact order."""
    wh = Warehouse(spark, raw_dir)
    return reports.payment_reconciliation(wh.table("fact_order_lines"), wh.table("clean_payments"))


def payment_method_mix_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment attempts and amounts per month, method, currency and status."""
    return reports.payment_method_mix(Warehouse(spark, raw_dir).table("clean_payments"))


def orphan_references_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Identifiers in orders, payments and refunds that point to nothing."""
    wh = Warehouse(spark, raw_dir)
    # Read four times.
    orders = stored(wh.table("clean_orders").select("order_id", "customer_id", "product_id"), "order-references")
    return reports.orphan_references(
        orders, wh.table("clean_customers"), wh.table("clean_products"),
        wh.table("clean_payments"), wh.table("clean_refunds"),
    )


def cohort_revenue_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Net revenue per signup cohort and period, cumulative per cohort member."""
    wh = Warehouse(spark, raw_dir)
    return reports.cohort_revenue(wh.table("fact_order_lines"), wh.table("clean_customers"))


def refund_latency_by_reason_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per refund reason: refunds, median and p90 days from order to refund, refunds before the order."""
    wh = Warehouse(spark, raw_dir)
    return reports.refund_latency_by_reason(wh.table("clean_refunds"), wh.table("fact_order_lines"))


def customer_ltv_by_country_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer country: customers, buyers, repeat buyers, lifetime value and repeat rate."""
    return reports.customer_ltv_by_country(Warehouse(spark, raw_dir).table("customer_ltv"))


def channel_cohort_retention_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Signup-month and channel cohorts: active customers per calendar-month period and retention."""
    wh = Warehouse(spark, raw_dir)
    return reports.channel_cohort_retention(wh.table("fact_order_lines"), wh.table("clean_customers"))


def multi_touch_attribution_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order revenue shared among the ad touches that led to it, against their cost."""
    wh = Warehouse(spark, raw_dir)
    return attribution.multi_touch_attribution(stored(wh.order_revenue, "order-revenue"), clean_ad_touches(wh.raw("ad_touches")))


def products_bought_together_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten products most often in the same basket as each product."""
    wh = Warehouse(spark, raw_dir)
    found = baskets.baskets(wh.raw("order_items"), wh.clean_orders)
    return baskets.products_bought_together(stored(found.select("products"), "baskets"))


def second_purchase_curve_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chance of a second order by days since the first."""
    orders = Warehouse(spark, raw_dir).clean_orders.where(F.col("status") != CANCELLED)
    return repurchase.second_purchase_curve(orders.select("customer_id", "order_date"))


def refund_development_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refunds by months since the order month, and the revenue they leave."""
    wh = Warehouse(spark, raw_dir)
    return refund_triangle.refund_development(wh.clean_orders, wh.clean_refunds)


def forecast_backtest_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Errors of the daily revenue forecast per number of days ahead, replayed from every past day."""
    return backtest.forecast_backtest(stored(Warehouse(spark, raw_dir).table("daily_revenue"), "daily-revenue"))


def channel_payback_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Months until new customers' profit pays back the spend, per signup month and channel."""
    wh = Warehouse(spark, raw_dir)
    return payback.channel_payback(
        wh.table("fact_order_lines"), stored(wh.table("clean_customers"), "customers"), wh.table("clean_marketing_spend")
    )


def payment_capture_latency_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hours from order to first captured payment, per order month and payment method."""
    wh = Warehouse(spark, raw_dir)
    return capture_latency.payment_capture_latency(wh.table("clean_orders"), wh.table("clean_payments"))


# ---- data quality -------------------------------------------------------------------


def data_quality_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing, unparseable, repeated-key and unknown-reference counts per raw column."""
    wh = Warehouse(spark, raw_dir)
    raw = {t: wh.raw(t) for t in ("orders", "customers", "products", "payments", "refunds", "marketing_spend")}
    return quality.data_quality_report(raw, wh.table("clean_customers"), wh.table("clean_products"))


def quarantine_rejected_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write every raw order row that cleaning drops, with its reason; list them."""
    # Rows are kept exactly as stored; missing tokens never parse as numbers, so the reasons are unchanged.
    rejected = quality.quarantine_rejected_orders(_as_stored(spark, raw_dir, "orders"))
    stored = _written(spark, publish(rejected), "quarantine_rejected_orders")
    return stored.select(
        F.col("order_id").cast("bigint").alias("order_id"), F.col("copy_number").cast("int").alias("copy_number"), "reason"
    )


# ---- learned models -----------------------------------------------------------------


def customer_kmeans_segments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five k-means clusters of standardised log RFM values, with each row's centroid distance."""
    from basketry.models.kmeans import customer_kmeans_segments

    return customer_kmeans_segments(Warehouse(spark, raw_dir).table("rfm_segments"))


def churn_propensity_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score the chance of no order in the next 90 days; write and return the scored customers."""
    from basketry.models.churn import churn_propensity

    wh = Warehouse(spark, raw_dir)
    orders = stored(wh.table("fact_order_lines").select("customer_id", "order_date", "gross_revenue"), "order-measures")
    scored = churn_propensity(orders, wh.table("clean_customers"))
    return _written(spark, scored, "churn_propensity")


def predicted_ltv_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Historical lifetime value plus the revenue predicted over the next year."""
    from basketry.models.lifetime_value import predicted_ltv

    wh = Warehouse(spark, raw_dir)
    columns = ("customer_id", "order_date", "gross_revenue", "refund_amount", "net_revenue", "gross_profit")
    orders = stored(wh.table("fact_order_lines").select(*columns), "order-measures")
    return predicted_ltv(orders, customer_ltv(orders, wh.table("clean_customers")))


def learned_revenue_forecast_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue forecast from a trend and seasonality regression."""
    from basketry.models.forecast import learned_revenue_forecast

    return learned_revenue_forecast(stored(Warehouse(spark, raw_dir).table("daily_revenue"), "daily-revenue"))


def product_recommendations_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten products for each customer that they have not bought yet, learned from all baskets."""
    from basketry.models.recommendations import recommend

    wh = Warehouse(spark, raw_dir)
    live = stored(wh.clean_orders.where(F.col("status") != CANCELLED).select("order_id", "customer_id", "order_date", "product_id", "status"), "orders")
    found = stored(baskets.baskets(wh.raw("order_items"), live), "baskets")
    bought = live.select("customer_id", "product_id").union(found.select("customer_id", F.explode("products")))
    return recommend(stored(bought.where("customer_id IS NOT NULL AND product_id IS NOT NULL").distinct(), "purchases"), found)


# ---- streaming and incremental ------------------------------------------------------


def _streaming_job(name: str, doc: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        from basketry.streaming import pipeline

        return getattr(pipeline, name)(spark, raw_dir, output_root(spark, name))

    job.__name__ = f"{name}_job"
    job.__doc__ = doc
    return job


stream_clean_orders_job = _streaming_job(
    "stream_clean_orders", "Clean orders kept current from the order stream; the final clean table.")
stream_daily_revenue_job = _streaming_job(
    "stream_daily_revenue", "Daily revenue kept current from order and refund streams; the final table.")
stream_customer_ltv_job = _streaming_job(
    "stream_customer_ltv", "Customer lifetime value kept current from customer, order and refund streams.")
stream_hourly_orders_job = _streaming_job(
    "stream_hourly_orders", "Orders, buyers and gross revenue per order hour, late rows included.")
stream_payment_reconciliation_job = _streaming_job(
    "stream_payment_reconciliation", "Payment reconciliation kept current from order and payment streams.")
late_refund_merge_job = _streaming_job(
    "late_refund_merge", "Refunds arriving in batches merged into the fact; refund total and net revenue per order.")


def incremental_batch_refresh_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the raw files not processed before, merge them, rewrite all results; the manifest."""
    from basketry.streaming.incremental import incremental_batch_refresh

    root = output_root(spark, "incremental_batch_refresh")
    return incremental_batch_refresh(spark, raw_dir, f"{root}/state", f"{root}/results")


# ---- SQL models ---------------------------------------------------------------------


def _sql_job(model: str, doc: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return sql_models.sql_model(spark, raw_dir, model)

    job.__name__ = f"sql_{model}_job"
    job.__doc__ = doc
    return job


sql_stg_orders_job = _sql_job("stg_orders", "SQL staging model of raw orders.")
sql_stg_customers_job = _sql_job("stg_customers", "SQL staging model of raw customers.")
sql_daily_revenue_job = _sql_job("mart_daily_revenue", "SQL daily revenue before refunds.")
sql_customer_ltv_job = _sql_job("mart_customer_ltv", "SQL lifetime value of every fact customer id.")
sql_cohort_retention_job = _sql_job("mart_cohort_retention", "SQL cohort retention from the customer-cohort intermediate.")
sql_marketing_roi_job = _sql_job("mart_marketing_roi", "SQL ROAS and CAC per month and channel.")
sql_rfm_segments_job = _sql_job("mart_rfm_segments", "SQL projection of the scored RFM customers.")


def sql_models_build_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the SQL layer and report each model's row count."""
    return sql_models.sql_models_build(spark, raw_dir)


# ---- batch runs and exports --------------------------------------------------------


def build_marts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the fact and six marts; row count per table."""
    return batch.build_marts_run(spark, raw_dir, output_root(spark, "build_marts"))


def full_batch_run_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole batch run, written; row count per written result."""
    return batch.full_batch_run(spark, raw_dir, output_root(spark, "full_batch_run"))


def csv_batch_run_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the raw tables as CSV, run everything from those files; rows and revenue per result."""
    root = output_root(spark, "csv_batch_run")
    batch.export_raw_csv(spark, raw_dir, f"{root}/exports")
    return batch.csv_batch_run(spark, f"{root}/exports", f"{root}/results")


def export_json_records_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer lifetime value mart as JSON records, written as JSON-lines files."""
    path = f"{output_root(spark, 'export_json_records')}/customer_ltv"
    write_json_records(Warehouse(spark, raw_dir).result("customer_ltv"), path)
    return spark.read.text(path).withColumnRenamed("value", "record")


def api_results_snapshot_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish every served result as a committed JSON snapshot; row count per result."""
    return batch.api_results_snapshot(spark, raw_dir, output_root(spark, "api_results_snapshot"))


__all__ = [name for name in dir() if name.endswith("_job")]
