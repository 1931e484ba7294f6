"""The interaction of filters, against every order applied plainly to every document."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from basketry.llm.filter_audit import audit_filters
from tests.llm.helpers import SCHEMA, prose

LABELS = "doc_id bigint, quality int, toxic int"


def _failed(texts: list[tuple[int | None, str]]) -> list[set[str]]:
    """The filters that each text fails, stated plainly."""
    out = []
    for doc_id, text in texts:
        words = text.split()
        out.append({
            *("A" if len(words) < 200 else ""),
            *("B" if 100 * len(set(words)) < 50 * len(words) else ""),
            *("C" if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text) else ""),
            *("D" if set(text) & set("#$%&*|") else ""),
            *("E" if doc_id is not None and any(i is not None and i < doc_id and t == text for i, t in texts) else ""),
        })
    return out


def test_every_step_of_every_order_equals_plain_filtering(spark):
    draw = random.Random(5)
    texts = []
    for seed in range(40):
        words = prose(seed, draw.choice([20, 199, 200, 260]), draw.choice([40, 5000]))
        text = " ".join(w.upper() if draw.random() < 0.1 * (seed % 2) else w for w in words)
        texts.append(text + draw.choice(["", "", " 5 %", "\n|"]))
    texts += texts[:15] + [None, None, ""]
    langs = [draw.choice(["en", "de", None, ""]) for _ in texts]
    ids = [*range(1, len(texts)), None]
    marks = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in ids[:-1:2]}
    docs = spark.createDataFrame([(i, t, l, None, "x") for i, t, l in zip(ids, texts, langs)], SCHEMA)
    docs = docs.withColumn("quality", F.lit(1)).withColumn("part", F.lit("x")).withColumn("fails", F.lit(0))
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], LABELS)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, labels.union(labels)).collect()}

    failed = _failed([(i, t or "") for i, t in zip(ids, texts)])
    expected, removals = {}, Counter()
    for part in ("en", "de", ""):
        rows = [(f, marks.get(i, (0, 0))) for f, l, i in zip(failed, langs, ids) if (l or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                removals[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for f, _ in rows) - len(gone), sum(f == {name} for f, _ in rows),
                    sum(m[0] == 1 for _, m in gone), sum(m[1] == 1 for _, m in gone),
                )
    assert got == {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_own_filters_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "web", "x"), (2, "a", "en", "web", "x")], SCHEMA)
    labels = spark.createDataFrame([], LABELS)
    rows = audit_filters(docs, labels, {"S": F.size("words") < 2}).orderBy("filter_order", "step").collect()
    assert [(r.filter_order, r.step, r.kept, r.removed) for r in rows] == [("ES", 1, 2, 0), ("ES", 2, 1, 1), ("SE", 1, 1, 1), ("SE", 2, 1, 0)]
    assert audit_filters(docs.limit(0), labels).count() == 0
    with pytest.raises(ValueError):
        audit_filters(docs, labels, {"E": F.lit(True)})
