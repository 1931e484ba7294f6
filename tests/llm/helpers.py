"""Small document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, note string"


def documents(spark, texts, **cells):
    """One document per text, ids from 1, with a column that operators don't know."""
    rows = [(k, t, cells.get("lang", "en"), cells.get("source", "web"), "x") for k, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 2000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(words)]


def edited(words: list[str], changes: int, seed: int) -> list[str]:
    draw, out = random.Random(seed), list(words)
    for k in range(changes):
        out[draw.randrange(len(out))] = f"edit{seed}x{k}"
    return out
