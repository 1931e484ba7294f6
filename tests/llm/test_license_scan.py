"""License notices: phrases against plain counting, wordings with changed words, odd rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from basketry.llm.license_scan import LEAST_SCORE, PHRASES, compare_words, find_licenses, license_spans
from basketry.llm.license_texts import LICENSE_TEXTS
from tests.llm.helpers import SCHEMA, documents, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_are_counted_in_place(spark):
    draw = random.Random(2)
    pieces = ["cc", "by", "CC-BY", "MIT", "license", "Apache License", "GNU General Public", "License.", "élan", "\n", "(mit)", "_"]
    texts = [" ".join(draw.choices(pieces, k=draw.randrange(40))) for _ in range(80)] + [None, "", "...", "cc by cc by", "mit"]
    docs = documents(spark, texts).withColumn("words", F.lit(1)).withColumn("text_hash", F.lit(1)).withColumn("spans", F.lit(1))
    for row in find_licenses(docs).collect():
        words = _words(texts[row.doc_id - 1])
        places = [
            (at, label) for phrase, label in PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        assert (row.n_words, row.n_phrases) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.phrase_labels == sorted({label for _, label in places})
        assert set(row.phrase_labels) <= set(row.labels) and 0 <= row.score <= 1


def test_wordings_are_found_where_they_stand_even_with_changes(spark):
    draw = random.Random(4)
    texts, expected = [], []
    for label, wording in LICENSE_TEXTS:
        words = _words(wording)
        for change in ("none", "other", "more", "less"):
            copy = list(words)
            for _ in range(len(words) // 20):
                at = draw.randrange(1, len(copy) - 1)
                copy[at : at + (change in ("other", "less"))] = [] if change in ("none", "less") else ["changed"]
            before = prose(len(texts), draw.randrange(300))
            texts.append(" ".join([*before, *copy, *prose(len(texts) + 999, 50)]))
            expected.append((label, len(before), len(before) + len(copy) - 1))
    found = {r.doc_id: r.spans for r in license_spans(documents(spark, texts)).collect()}
    for doc_id, (label, first, last) in enumerate(expected, 1):
        assert [s.label for s in found[doc_id]] == [label]
        assert abs(found[doc_id][0].first - first) <= 2 and abs(found[doc_id][0].last - last) <= 2


def test_candidates_lose_nothing_that_plain_comparison_finds(spark):
    texts = [" ".join(prose(k, 40) + _words(LICENSE_TEXTS[k % len(LICENSE_TEXTS)][1])[k % 7 :]) for k in range(60)]
    found = {r.doc_id for r in license_spans(documents(spark, texts)).collect()}
    plain = {
        k for k, text in enumerate(texts, 1) for _, wording in LICENSE_TEXTS
        if compare_words(_words(text), _words(wording))[2] >= LEAST_SCORE
    }
    assert found == plain and 0 < len(found) < 60


def test_many_notices_repeated_rows_and_no_rows(spark):
    notice = "Released under the MIT License. "
    rows = [(None, notice * 3000, "en", "web", "x")] * 2 + [(1, notice, "en", "web", "x"), (1, "other text", "en", "web", "x")]
    got = find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, len(r.spans), r.n_phrases) for r in got) == [(0, 3000, 3000), (0, 3000, 3000), (1, 0, 0), (1, 1, 1)]
    long = next(r for r in got if r.doc_id is None)
    assert [(s.first, s.last) for s in long.spans] == [(5 * k, 5 * k + 4) for k in range(3000)]
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
    assert license_spans(documents(spark, ["some text here"]), []).count() == 0
