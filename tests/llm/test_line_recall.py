"""How many of the lines that are similar by edits the line groups bring together."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketry.llm import line_dedup
from basketry.llm.line_dedup import line_verdicts, line_words
from tests.llm.helpers import documents


def _changed(draw: random.Random, words: list[str], vocabulary: list[str]) -> list[str]:
    """Other words in place of some, at most a quarter of the characters."""
    out, left = list(words), draw.uniform(0, 0.25) * len(" ".join(words))
    for k in draw.sample(range(len(words)), len(words)):
        word = draw.choice(vocabulary)
        left -= max(len(word), len(words[k]))
        if left < 0 and out != words:
            break
        out[k] = word
    return out


@pytest.fixture(scope="module")
def sample_lines(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).select(line_words(F.col("line")).alias("words")).distinct()
    return sorted(r.words for r in lines.collect())


@pytest.mark.parametrize("chars", [(16, 32), (32, 64), (64, 180), (180, 500), (500, 1000), (3000, None)])
def test_similar_lines_are_found_at_every_length(spark, sample_lines, chars):
    draw = random.Random(chars[0])
    vocabulary = sorted({w for words in sample_lines for w in words})
    if chars[1] is None:  # few documents have a line of this length, so lines are joined to some
        shuffled = draw.sample(sample_lines, len(sample_lines))
        chosen = [sum(shuffled[k : k + 40], []) for k in range(0, 2400, 40)]
    else:
        chosen = [words for words in sample_lines if chars[0] <= len(" ".join(words)) < chars[1]]
        chosen = draw.choices(chosen, k=600)
    # Each document holds a line and its changed copy.
    docs = documents(spark, [f"{' '.join(a)}\n{' '.join(_changed(draw, a, vocabulary))}" for a in chosen])
    first, second = (F.split("text", "\n")[k] for k in (0, 1))
    near = F.levenshtein(first, second) <= 0.25 * F.greatest(F.length(first), F.length(second))
    similar = {r.doc_id for r in docs.where(near).collect()}
    groups = line_verdicts(docs).groupBy("doc_id").agg(F.count_distinct("group_id").alias("n")).where("n = 1")
    found = {r.doc_id for r in groups.collect()}
    assert len(similar) > 0.3 * len(chosen)
    assert len(found & similar) >= 0.9 * len(similar)


def _notices() -> list[str]:
    """Made-up notices that share their first sentence; of the rest, only the two of a pair have half in common."""
    draw = random.Random(8)

    def words(n: int) -> list[str]:
        return ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n)]

    opening, lines = words(18), []
    for _ in range(30):
        common = words(6)
        lines += [" ".join(opening + common + words(6)) for _ in range(2)]
    return lines


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_lines_meet_whatever_stands_between_them_under_a_key(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PART", 7)
    lines = _notices()
    table = spark.createDataFrame([(k, line, len(line), len(line.split())) for k, line in enumerate(lines)], "line_key bigint, line string, size int, n_words int")
    keys = [set() for _ in lines]
    for r in line_dedup._block_keys(table).collect():
        keys[r.line_key].add(r.block_key)
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if keys[i] & keys[j] and 4 * _edits(a, b) <= max(len(a), len(b)):
                group = [group[j] if g == group[i] else g for g in group]
    assert len(set(group)) < 35
    found = {r.doc_id: r.group_id for r in line_verdicts(documents(spark, lines)).collect()}
    first = {}
    assert [first.setdefault(found[k + 1], k) for k in range(len(lines))] == [group.index(g) for g in group]


def test_long_lines_with_misspelt_words_are_found(spark, sample_lines):
    draw = random.Random(11)
    chosen = draw.sample([" ".join(words) for words in sample_lines if 180 <= len(" ".join(words)) < 400], 300)

    def misspelt(line: str) -> str:
        """One letter in thirty replaced, made up for the test."""
        letters = list(line)
        for k in draw.sample([k for k, c in enumerate(letters) if c != " "], len(letters) // 30):
            letters[k] = draw.choice("bcdfgklmprstu")
        return "".join(letters)

    docs = documents(spark, [f"{line}\n{misspelt(line)}" for line in chosen])
    groups = line_verdicts(docs).groupBy("doc_id").agg(F.count_distinct("group_id").alias("n")).where("n = 1")
    assert groups.count() >= 0.9 * len(chosen)
