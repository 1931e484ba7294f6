"""Data-quality checks on the raw exports and the quarantine of rejected orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.parsing import NUMBER_PATTERN, parse_decimal, parse_timestamp, strip_ws
from basketry.operators.cleaning import MONEY, QUANTITY
from basketry.operators.dedupe import copy_numbers
from basketry.sources.raw import DEFAULT_TABLE_NAMES, REQUIRED_COLUMNS, TABLES

# Columns holding dates, and columns holding money or quantities, per raw table.
DATE_COLUMNS = {
    "orders": ("order_date",),
    "customers": ("signup_date",),
    "payments": ("payment_date",),
    "refunds": ("refund_date",),
    "marketing_spend": ("spend_date",),
}
NUMBER_COLUMNS = {
    "orders": ("quantity", "unit_price", "discount_pct"),
    "products": ("unit_cost",),
    "payments": ("amount",),
    "refunds": ("amount",),
    "marketing_spend": ("spend",),
}
KEY_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "payments": "payment_id",
    "refunds": "refund_id",
}


def _unparseable_date(c: str) -> Column:
    return F.col(c).isNotNull() & parse_timestamp(c).isNull()


def _unparseable_number(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.coalesce(strip_ws(c).rlike(NUMBER_PATTERN), F.lit(False))


def _table_checks(name: str, df: DataFrame) -> DataFrame:
    """Every per-column count of one table in a single aggregation, then one row per check."""
    checks: list[tuple[str, str, Column]] = []
    for c in REQUIRED_COLUMNS[name]:
        checks.append((c, "missing", F.count_if(F.col(c).isNull())))
    for c in DATE_COLUMNS.get(name, ()):
        checks.append((c, "unparseable", F.count_if(_unparseable_date(c))))
    for c in NUMBER_COLUMNS.get(name, ()):
        checks.append((c, "unparseable", F.count_if(_unparseable_number(c))))
    key = KEY_COLUMNS.get(name)
    if key:
        repeated = (
            F.count(key) - F.count_distinct(key) + F.greatest(F.count_if(F.col(key).isNull()) - 1, F.lit(0))
        )
        checks.append((key, "repeated_key", repeated))
    row = df.agg(*[expr.cast("bigint").alias(f"_c{i}") for i, (_, _, expr) in enumerate(checks)])
    cells = F.array(
        *[
            F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check"), F.col(f"_c{i}").alias("rows"))
            for i, (col, check, _) in enumerate(checks)
        ]
    )
    return row.select(F.inline(cells)).select(
        F.lit(DEFAULT_TABLE_NAMES[name]).alias("table_name"), "column_name", "check", "rows"
    )


def _unknown(src: DataFrame, column: str, target: DataFrame, target_key: str, table: str) -> DataFrame:
    present = src.select(F.col(column).alias("_v")).filter(F.col("_v").isNotNull())
    known = target.select(F.col(target_key).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    # Counted first: a value that very many rows carry reaches the join as one row.
    counts = present.groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(known, "_v", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows")).select(
        F.lit(DEFAULT_TABLE_NAMES[table]).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit("unknown_reference").alias("check"),
        "rows",
    )


def data_quality_report(raw: dict[str, DataFrame], clean_customers: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Counts of missing, unparseable, repeated-key and unknown-reference cells per raw column.

    ``raw`` holds the raw tables with missing tokens already read as null. Order
    customers and products are checked against the clean customer and product
    ids (exact text); payment and refund orders against the raw order ids.
    """
    parts = [_table_checks(name, raw[name]) for name in TABLES]
    parts += [
        _unknown(raw["orders"], "customer_id", clean_customers, "customer_id", "orders"),
        _unknown(raw["orders"], "product_id", clean_products, "product_id", "orders"),
        _unknown(raw["payments"], "order_id", raw["orders"], "order_id", "payments"),
        _unknown(raw["refunds"], "order_id", raw["orders"], "order_id", "refunds"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _reject_reason() -> Column:
    return (
        F.when(F.col("copy_number") > 1, "duplicate")
        .when(~(F.col("_quantity") > 0), "bad_quantity")
        .when(~(F.col("_unit_price") > 0), "bad_price")
    )


def quarantine_rejected_orders(raw_orders: DataFrame) -> DataFrame:
    """Every raw order row that order cleaning drops, unchanged, with copy number and reason.

    Reasons are checked in order: a later copy of an order id is a
    ``duplicate``; otherwise a parsed quantity or unit price that is not above 0
    is ``bad_quantity`` or ``bad_price``. Rows kept by cleaning are absent, so
    clean rows plus quarantined rows equal the raw row count.
    """
    numbered = copy_numbers(raw_orders, ["order_id"])
    checked = numbered.select(
        "*",
        parse_decimal("quantity", *QUANTITY, label="orders.quantity").alias("_quantity"),
        parse_decimal("unit_price", *MONEY, label="orders.unit_price").alias("_unit_price"),
    )
    rejected = checked.withColumn("reason", _reject_reason()).filter(F.col("reason").isNotNull())
    return rejected.drop("_quantity", "_unit_price")


__all__ = ["data_quality_report", "quarantine_rejected_orders"]
