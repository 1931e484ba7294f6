"""Fill-in-the-middle texts: cuts against regular expressions, ranks against counting, exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import fill_in_middle as fim
from tests.llm.helpers import SCHEMA, documents

PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+", "word": r"\S*\s|\S+"}


def _texts() -> list[str | None]:
    draw = random.Random(3)
    made = ["".join(draw.choices("ab \n.é漢😀<>PSM", k=draw.randrange(90))) for _ in range(120)]
    return [*made, None, "", "\n", "\n\n\n", "one line", "has <P> already", "has <M>", "<S", ">", "long line. " * 30_000, "x\n" * 50_000]


def test_ranks_equal_counts():
    values = np.random.default_rng(1).integers(0, 5, 1000).astype(np.uint8)
    for part in (values, values[:64], values[:1], values[:0]):
        matrix = fim.WaveletMatrix(part, 3)
        end = np.arange(len(part) + 1)
        for value in range(6):
            assert matrix.rank(value, end // 3, end).tolist() == [int((part[e // 3 : e] == value).sum()) for e in end]


@pytest.mark.parametrize("unit", fim.UNITS)
def test_cuts_follow_the_units_and_texts_can_be_restored(spark, monkeypatch, unit):
    monkeypatch.setattr(fim, "BLOCK_BYTES", 200_000)
    texts = _texts()
    docs = documents(spark, texts).withColumn("n", F.lit("x")).withColumn("form", F.lit("x")).withColumn("h1", F.lit(0))
    out = fim.fill_in_middle(docs, unit, percent=90).withColumn("restored", fim.restore_text(F.col("output"), F.col("form")))
    rows = {r.doc_id: r for r in out.collect()}
    assert len(rows) == len(texts) and {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for doc_id, text in enumerate(texts, 1):
        text, row = text or "", rows[doc_id]
        units = re.findall(PATTERNS[unit], text)
        digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
        draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        assert row.n == len(units) and row.restored == text
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            assert (row.form, row.prefix_chars, row.middle_chars, row.output) == ("plain", None, None, text)
            continue
        first, second = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
        assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))
        expected = f"<S>{suffix}<P>{prefix}<M>{middle}" if draws[3] % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert row.output == expected


def test_no_documents_and_no_id(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
    row = fim.fill_in_middle(spark.createDataFrame([(None, "a\nb", "en", "web", "x")] * 2, SCHEMA)).distinct().collect()
    assert len(row) == 1 and row[0].n == 2
    with pytest.raises(ValueError):
        fim.fill_in_middle(spark.createDataFrame([], SCHEMA), "page")
