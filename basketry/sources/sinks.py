"""Writing results: Parquet tables, JSON-record folders and sorted CSV exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON record options: keep null keys, ISO timestamps without a zone.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}

# CSV with every cell quoted and its text unchanged; nulls become empty cells.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}

# Rows of one CSV file. One task reads a whole file if cells hold line breaks.
ROWS_PER_FILE = 1_000_000


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run wrote there."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def json_record(df: DataFrame) -> Column:
    """One JSON object per row: every column under its name, in order, nulls kept."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def export_json_records(df: DataFrame) -> DataFrame:
    """``record``: each row as a JSON object with ISO dates and explicit nulls."""
    return df.select(json_record(df).alias("record"))


def write_json_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of JSON-lines files, one record per row."""
    export_json_records(df).write.mode("overwrite").text(path)


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a JSON-records folder back with the schema it was written from."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def write_csv(df: DataFrame, path: str, order: Mapping[str, bool]) -> None:
    """Write ``df`` as a new folder of CSV files whose rows are in order, file after file.

    ``order`` maps the sorting columns to whether they ascend. Columns that start with
    ``_`` can sort the rows, but aren't written.
    """
    ordered = df.orderBy(*order, ascending=list(order.values())).select(*[c for c in df.columns if not c.startswith("_")])
    ordered.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)
