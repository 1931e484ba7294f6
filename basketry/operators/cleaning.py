"""Cleaning the raw exports into typed tables.

Each cleaner is ``DataFrame -> DataFrame``: keep the first copy of each key (in
file order, before any validation), then parse and normalise columns. The
``_seq`` position column is carried along so later steps can still break ties
by input order; :func:`basketry.operators.publish` drops it on output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.parsing import normalize_label, parse_decimal, parse_timestamp, strip_ws, stripped_texts
from basketry.operators.dedupe import keep_first

# Declared scales of parsed values.
QUANTITY = (12, 3)
MONEY = (14, 4)
DISCOUNT = (7, 4)

# Defaults for missing labels.
DEFAULT_ORDER_STATUS = "completed"
DEFAULT_PAYMENT_STATUS = "captured"
DEFAULT_CURRENCY = "USD"
DEFAULT_CHANNEL = "unknown"
DEFAULT_COUNTRY = "UNKNOWN"
DEFAULT_CATEGORY = "uncategorized"
DEFAULT_BRAND = "unknown"

CANCELLED = "cancelled"


def _money(c: str, label: str) -> Column:
    return parse_decimal(c, *MONEY, label=label, stripped=True)


def _internal(df: DataFrame) -> list[str]:
    """Internal columns (``_seq`` and friends) that typing passes through."""
    return [c for c in df.columns if c.startswith("_")]


def typed_customers(first: DataFrame) -> DataFrame:
    """Type already-deduplicated customer rows: stripped id, labels, parsed signup."""
    first = stripped_texts(first, ["signup_date"])
    return first.select(
        strip_ws("customer_id").alias("customer_id"),
        parse_timestamp("signup_date", stripped=True).alias("signup_date"),
        normalize_label("acquisition_channel", DEFAULT_CHANNEL, "lower").alias("acquisition_channel"),
        normalize_label("country", DEFAULT_COUNTRY, "upper").alias("country"),
        *_internal(first),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """First row per raw id; stripped id, normalised channel and country, parsed signup.

    Ids are deduplicated before they are stripped, so two raw ids that differ only
    in padding both survive and then share one id.
    """
    return typed_customers(keep_first(raw, ["customer_id"]))


def typed_products(first: DataFrame) -> DataFrame:
    """Type already-deduplicated product rows: labels and numeric unit cost."""
    first = stripped_texts(first, ["unit_cost"])
    return first.select(
        "product_id",
        "sku",
        "name",
        normalize_label("category", DEFAULT_CATEGORY, "lower").alias("category"),
        normalize_label("brand", DEFAULT_BRAND, None).alias("brand"),
        _money("unit_cost", "products.unit_cost").alias("unit_cost"),
        *_internal(first),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """First row per product id; normalised category and brand, numeric unit cost."""
    return typed_products(keep_first(raw, ["product_id"]))


def parse_order_columns(df: DataFrame) -> DataFrame:
    """Typed order columns without dedupe or filtering (used by cleaning and quality checks)."""
    df = stripped_texts(df, ["order_date", "quantity", "unit_price", "discount_pct"])
    return df.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        "customer_id",
        "product_id",
        parse_timestamp("order_date", stripped=True).alias("order_date"),
        parse_decimal("quantity", *QUANTITY, label="orders.quantity", stripped=True).alias("quantity"),
        _money("unit_price", "orders.unit_price").alias("unit_price"),
        parse_decimal("discount_pct", *DISCOUNT, label="orders.discount_pct", stripped=True).alias("discount_pct"),
        "shipping_country",
        normalize_label("status", DEFAULT_ORDER_STATUS, "lower").alias("status"),
        *_internal(df),
    )


def valid_order() -> Column:
    """The row filter of order cleaning: positive quantity and unit price."""
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def clean_orders(raw: DataFrame) -> DataFrame:
    """First row per order id (before validation), parsed, then positive quantity and price only.

    A bad first copy removes the order even when a later copy is good. Undated
    rows and out-of-range discounts stay.
    """
    return typed_orders(keep_first(raw, ["order_id"]))


def typed_orders(first: DataFrame) -> DataFrame:
    """Type already-deduplicated order rows and keep positive quantity and price."""
    return parse_order_columns(first).filter(valid_order())


def clean_payments(raw: DataFrame) -> DataFrame:
    """First row per payment id; normalised status and currency, parsed date and amount."""
    return typed_payments(keep_first(raw, ["payment_id"]))


def typed_payments(first: DataFrame) -> DataFrame:
    """Type already-deduplicated payment rows."""
    first = stripped_texts(first, ["payment_date", "amount"])
    return first.select(
        F.col("payment_id").cast("bigint").alias("payment_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        parse_timestamp("payment_date", stripped=True).alias("payment_date"),
        _money("amount", "payments.amount").alias("amount"),
        normalize_label("currency", DEFAULT_CURRENCY, "upper").alias("currency"),
        "payment_method",
        normalize_label("status", DEFAULT_PAYMENT_STATUS, "lower").alias("status"),
        *_internal(first),
    )


def clean_refunds(raw: DataFrame) -> DataFrame:
    """First row per refund id; parsed date and amount. Negative and oversized amounts stay."""
    return typed_refunds(keep_first(raw, ["refund_id"]))


def typed_refunds(first: DataFrame) -> DataFrame:
    """Type already-deduplicated refund rows."""
    first = stripped_texts(first, ["refund_date", "amount"])
    return first.select(
        F.col("refund_id").cast("bigint").alias("refund_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        parse_timestamp("refund_date", stripped=True).alias("refund_date"),
        _money("amount", "refunds.amount").alias("amount"),
        "reason",
        *_internal(first),
    )


def clean_marketing_spend(raw: DataFrame) -> DataFrame:
    """Every booking, repeats included; normalised channel, parsed date and amount."""
    raw = stripped_texts(raw, ["spend_date", "spend"])
    return raw.select(
        parse_timestamp("spend_date", stripped=True).alias("spend_date"),
        normalize_label("channel", DEFAULT_CHANNEL, "lower").alias("channel"),
        "campaign",
        _money("spend", "marketing_spend.spend").alias("spend"),
        *_internal(raw),
    )


def clean_ad_touches(raw: DataFrame) -> DataFrame:
    """First row per touch id; parsed time and cost, normalised channel. Campaigns and customer ids stay as exported."""
    first = stripped_texts(keep_first(raw, ["touch_id"]), ["touch_time", "cost"])
    return first.select(
        F.col("touch_id").cast("bigint").alias("touch_id"),
        "customer_id",
        parse_timestamp("touch_time", stripped=True).alias("touch_time"),
        normalize_label("channel", DEFAULT_CHANNEL, "lower").alias("channel"),
        "campaign",
        _money("cost", "ad_touches.cost").alias("cost"),
        *_internal(first),
    )


# Key of each raw table (the spend bookings have none) and the typing of its first copies.
KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "payments": "payment_id",
    "refunds": "refund_id",
}

TYPERS = {
    "customers": typed_customers,
    "products": typed_products,
    "orders": typed_orders,
    "payments": typed_payments,
    "refunds": typed_refunds,
    "marketing_spend": clean_marketing_spend,
}

CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "orders": clean_orders,
    "payments": clean_payments,
    "refunds": clean_refunds,
    "marketing_spend": clean_marketing_spend,
}


def clean_all(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean all six raw tables; every one of them is required."""
    missing = [t for t in CLEANERS if t not in raw]
    if missing:
        raise ValueError(f"clean_all needs all six raw tables; missing: {', '.join(missing)}")
    return {t: fn(raw[t]) for t, fn in CLEANERS.items()}
