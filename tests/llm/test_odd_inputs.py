"""Inputs that no one means to write but that models and exports do produce; all are made up for the test."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F

from basketry.llm.selection import pick
from basketry.llm.tool_chats import _read_arguments
from tests.llm.helpers import documents


def test_malformed_arguments_and_schemas_become_a_status():
    cases = [
        ('{"a": "\\ud83d"}', "{}", "$: not JSON"), ("{}", "not JSON", "schema: not valid"), ("{}", "true", None),
        ("{}", "false", "$: no arguments are allowed"), ("{}", "[1]", "schema: not valid"),
        ('{"a": "x"}', json.dumps({"properties": {"a": {"pattern": "("}}}), "schema: not valid"),
        ('{"a": 1}', json.dumps({"properties": {"a": {"minimum": "1"}}}), "schema: not valid"),
        ('{"a": 1}', json.dumps({"properties": {"a": {"minimum": 1}}}), None), ("{}", None, None), (None, None, None),
    ]
    arguments, schemas, expected = map(list, zip(*cases))
    batch = pa.RecordBatch.from_pydict({
        "arguments": pa.array(arguments, pa.string()), "schema": pa.array(schemas, pa.string()), "known": [True] * len(cases)
    })
    (out,) = _read_arguments(iter([batch]))
    assert out.column("error").to_pylist() == expected
    assert out.column("arguments_json")[0].as_py() is None


def test_documents_may_have_any_column_names(spark):
    docs = documents(spark, ["one", "two"]).withColumn("_doc_id", F.lit(1)).withColumn("_text_hash", F.lit(2))
    keys = docs.where("doc_id = 1").select("doc_id", F.xxhash64("text").alias("text_hash"))
    assert [r.text for r in pick(docs, keys, "left_anti").collect()] == ["two"]
    assert pick(docs, keys, "left_semi").columns == docs.columns
