"""Shared fixtures: a local Spark session and writers for small raw export folders."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

# Raw export columns and their stored types ("int64" ids, text elsewhere).
RAW_SCHEMAS = {
    "shop_orders": [
        ("order_id", pa.int64()), ("customer_id", pa.string()), ("product_id", pa.string()),
        ("order_date", pa.string()), ("quantity", pa.string()), ("unit_price", pa.string()),
        ("discount_pct", pa.string()), ("shipping_country", pa.string()), ("status", pa.string()),
    ],
    "shop_customers": [
        ("customer_id", pa.string()), ("signup_date", pa.string()),
        ("acquisition_channel", pa.string()), ("country", pa.string()),
    ],
    "shop_products": [
        ("product_id", pa.string()), ("sku", pa.string()), ("name", pa.string()),
        ("category", pa.string()), ("brand", pa.string()), ("unit_cost", pa.string()),
    ],
    "shop_payments": [
        ("payment_id", pa.int64()), ("order_id", pa.int64()), ("payment_date", pa.string()),
        ("amount", pa.string()), ("currency", pa.string()), ("payment_method", pa.string()),
        ("status", pa.string()),
    ],
    "shop_refunds": [
        ("refund_id", pa.int64()), ("order_id", pa.int64()), ("refund_date", pa.string()),
        ("amount", pa.string()), ("reason", pa.string()),
    ],
    "shop_marketing_spend": [
        ("spend_date", pa.string()), ("channel", pa.string()), ("campaign", pa.string()), ("spend", pa.string()),
    ],
}


def write_raw(folder: str, **tables: list[tuple]) -> str:
    """Write small raw exports (rows as tuples in column order) as one Parquet file per table.

    Tables not given are written empty, so every folder holds all six inputs.
    """
    os.makedirs(folder, exist_ok=True)
    for name, columns in RAW_SCHEMAS.items():
        rows = tables.get(name.removeprefix("shop_"), [])
        schema = pa.schema(columns)
        arrays = [pa.array([r[i] for r in rows], type=t) for i, (_, t) in enumerate(columns)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="basketry-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("basketry-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def raw_folder(tmp_path):
    """A function writing raw exports into a fresh folder and returning its path."""

    def make(**tables):
        return write_raw(str(tmp_path / "raw"), **tables)

    return make


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
