"""Reading the raw shop exports: six tables that every full run needs, and two more that single analyses read.

Columns bind by name, never by position, and extra columns pass through. Text
cells equal to a missing token become null. Every row carries ``_seq``, its
position in the input (file path, block, row), because "the first copy" of a
key means the earliest one in file order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketry.functions.parsing import MISSING_TOKENS, blank_missing

# Logical table name -> required columns, in the order they are published.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": (
        "order_id", "customer_id", "product_id", "order_date", "quantity",
        "unit_price", "discount_pct", "shipping_country", "status",
    ),
    "customers": ("customer_id", "signup_date", "acquisition_channel", "country"),
    "products": ("product_id", "sku", "name", "category", "brand", "unit_cost"),
    "payments": (
        "payment_id", "order_id", "payment_date", "amount", "currency", "payment_method", "status",
    ),
    "refunds": ("refund_id", "order_id", "refund_date", "amount", "reason"),
    "marketing_spend": ("spend_date", "channel", "campaign", "spend"),
    "order_items": ("item_id", "order_id", "product_id", "quantity", "unit_price"),
    "ad_touches": ("touch_id", "customer_id", "touch_time", "channel", "campaign", "cost"),
}

# The tables of a full run.
TABLES: tuple[str, ...] = ("orders", "customers", "products", "payments", "refunds", "marketing_spend")

# Logical table name -> stored table name inside a raw folder.
DEFAULT_TABLE_NAMES: dict[str, str] = {
    "orders": "shop_orders",
    "customers": "shop_customers",
    "products": "shop_products",
    "payments": "shop_payments",
    "refunds": "shop_refunds",
    "marketing_spend": "shop_marketing_spend",
    "order_items": "shop_order_items",
    "ad_touches": "shop_ad_touches",
}

SEQ = "_seq"


class MissingInputError(ValueError):
    """A required raw table or column is absent."""


@dataclass(frozen=True)
class RawSource:
    """Where the raw exports live and how to read them."""

    raw_dir: str
    fmt: str = "parquet"
    table_names: Mapping[str, str] | None = None
    missing_tokens: tuple[str, ...] = MISSING_TOKENS

    def path(self, table: str) -> str:
        """Path (a glob) of a table: ``<name>.<fmt>`` as one file or folder, or ``<name>/``.

        The folder form is where exports land as many files over time.
        """
        names = dict(DEFAULT_TABLE_NAMES)
        names.update(self.table_names or {})
        stored = names[table]
        base = self.raw_dir.rstrip("/")
        suffix = f".{self.fmt}" if self.fmt in ("parquet", "csv", "json", "orc") else ""
        if suffix and stored.endswith(suffix):
            return f"{base}/{stored}"
        return f"{base}/{stored}{{,{suffix}}}" if suffix else f"{base}/{stored}"


def _position_columns(fmt: str):
    """Expressions giving each row's position in the input, in file order."""
    if fmt == "parquet":
        pos = F.col("_metadata.row_index")
        block = F.lit(0).cast("bigint")
    else:
        # Row-based text formats have no row index; within one split the
        # generated id grows with the row position, and splits order by offset.
        pos = F.monotonically_increasing_id()
        block = F.col("_metadata.file_block_start")
    return F.struct(
        F.col("_metadata.file_path").alias("file"), block.alias("block"), pos.alias("pos")
    )


def _lines_are_rows(spark: SparkSession, path: str) -> bool:
    """Whether some CSV file at ``path`` is worth splitting, and every line there is a row by itself.

    A line with a quote outside whole quoted cells may belong to a cell with line breaks.
    """
    most = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if spark.read.format("binaryFile").load(path).where(F.col("length") > most).isEmpty():
        return False
    unquoted = F.regexp_replace("value", r'(?:^|,)(?:"[^"]*+")++(?=,|$)', "")
    return spark.read.text(path).where(unquoted.contains('"') | F.col("value").rlike(r"^\s+$")).isEmpty()


def with_positions(df: DataFrame, fmt: str, tokens: Iterable[str]) -> DataFrame:
    """Rows just read from files, with text cells equal to one of ``tokens`` as null, and ``_seq``."""
    columns = [
        (blank_missing(f.name, tokens) if isinstance(f.dataType, StringType) else F.col(f.name)).alias(f.name)
        for f in df.schema.fields
    ]
    return df.select(*columns, _position_columns(fmt).alias(SEQ))


def read_raw_table(
    spark: SparkSession,
    source: RawSource | str,
    table: str,
    missing_tokens: Iterable[str] | None = None,
) -> DataFrame:
    """Read one raw table by column name, with ``_seq`` and missing tokens as null.

    ``missing_tokens=()`` keeps text exactly as stored. Raises
    :class:`MissingInputError` naming the table and path, or the table and
    columns, when the input or a required column is absent. If quoted CSV
    cells hold line breaks, one task reads a whole CSV file: keep large exports
    of that kind in several files.
    """
    if isinstance(source, str):
        source = RawSource(source)
    if table not in REQUIRED_COLUMNS:
        raise ValueError(f"unknown raw table {table!r}; expected one of {', '.join(REQUIRED_COLUMNS)}")
    path = source.path(table)
    tokens = source.missing_tokens if missing_tokens is None else tuple(missing_tokens)
    try:
        if source.fmt == "parquet":
            df = spark.read.parquet(path)
        elif source.fmt == "csv":
            df = (
                spark.read.option("header", True)
                .option("escape", '"')
                .option("multiLine", not _lines_are_rows(spark, path))
                .option("inferSchema", False)
                .csv(path)
            )
        else:
            df = spark.read.format(source.fmt).load(path)
    except AnalysisException as exc:
        raise MissingInputError(f"raw table {table!r} not found at {path}: {exc}") from None
    missing = [c for c in REQUIRED_COLUMNS[table] if c not in df.columns]
    if missing:
        raise MissingInputError(
            f"raw table {table!r} at {path} lacks required column(s): {', '.join(missing)}"
        )
    return with_positions(df, source.fmt, tokens)


def load_raw_tables(
    spark: SparkSession,
    raw_dir: str,
    fmt: str = "parquet",
    table_names: Mapping[str, str] | None = None,
    missing_tokens: Iterable[str] = MISSING_TOKENS,
    tables: Iterable[str] = TABLES,
) -> dict[str, DataFrame]:
    """All raw tables as lazy DataFrames, keyed by logical name. Every table is required."""
    source = RawSource(raw_dir, fmt, table_names, tuple(missing_tokens))
    return {t: read_raw_table(spark, source, t) for t in tables}


def raw_row_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every raw table, repeats included; empty tables count 0."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(DEFAULT_TABLE_NAMES.get(name, name)).alias("table_name"), "row_count"
        )
        for name, df in raw.items()
    ]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return unioned
