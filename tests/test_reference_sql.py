"""Spark jobs against independent DuckDB statements of the same results, on sample exports."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from basketry import jobs
from basketry.operators.reference_sql import REFERENCE_SQL
from basketry.sources.raw import DEFAULT_TABLE_NAMES


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return False
    return a == b


def _key(row):
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def compare(spark_rows, duck_rows):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"rows differ:\n spark  {a}\n duckdb {b}"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def duck(sample_dir):
    con = duckdb.connect()
    for stored in DEFAULT_TABLE_NAMES.values():
        con.sql(f"CREATE VIEW {stored} AS SELECT * FROM read_parquet('{sample_dir}/{stored}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, sample_dir, name):
    job = getattr(jobs, f"{name}_job")
    got = job(spark, sample_dir).collect()
    expected = duck.sql(REFERENCE_SQL[name]).fetchall()
    compare([tuple(r) for r in got], expected)
