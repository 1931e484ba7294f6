"""Table operators: ``DataFrame -> DataFrame`` steps from raw rows to findings."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(df: DataFrame) -> DataFrame:
    """Drop internal columns (names starting with ``_``) before a result leaves the library."""
    return df.select(*[c for c in df.columns if not c.startswith("_")])
