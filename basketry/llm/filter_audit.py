"""How document filters interact: what each removes, in every order of applying them.

Spark reduces the documents to cells. A cell counts the documents of one part that fail
exactly the same filters, so five filters make at most 32 cells a part, however many
documents there are. A walk over the sets of active filters then follows the Gray code:
one filter is switched on or off at a time, each cell keeps count of the active filters
that it fails, and only cells whose count leaves or reaches zero change the survivors.
The survivors of all 32 sets are stored, and each step of each order is the difference
of two of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text_columns import words_of

#: The letter of the filter that removes texts which a document with a smaller id has.
REPEATED = "E"

STEPS = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def text_filters() -> dict[str, Column]:
    """When a document fails, by filter letter, over its ``text`` and ``words``.

    Too few words, too few different ones, too many capitals, characters of markup.
    """
    text, n_words = F.col("text"), F.size("words")
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct("words")) < 50 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """``part, fails, n_docs, n_good, n_toxic``: documents by the set of filters that they fail.

    ``fails`` has a bit for each of ``filters``, in order, then one for repeated texts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        text.alias("text"), words_of(text).alias("words"),
    )
    fails = sum((F.when(failed, 2**k).otherwise(0) for k, failed in enumerate(filters.values())), F.lit(0))
    measured = texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), fails.alias("fails"))
    # Joined by text and id, so that the copies of a common text are spread by their ids.
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    repeated = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    judged = measured.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
    return judged.groupBy("part", (F.col("fails") + F.when(repeated, 2 ** len(filters)).otherwise(0)).alias("fails")).agg(
        F.count("*").alias("n_docs"),
        *[F.coalesce(F.sum(mark), F.lit(0)).cast("bigint").alias(f"n_{mark}") for mark in ("good", "toxic")],
    )


def survivors(fails: np.ndarray, sizes: np.ndarray, n_filters: int) -> np.ndarray:
    """What is left of ``sizes`` (a row per cell) under each set of active filters, by the set's bits."""
    left = np.zeros((2**n_filters, sizes.shape[1]), np.int64)
    failing = np.zeros(len(fails), np.int64)
    active, now = 0, sizes.sum(axis=0)
    left[0] = now
    for turn in range(1, 2**n_filters):
        switched = turn & -turn  # the one bit in which this Gray code differs from the last
        active ^= switched
        hit = (fails & switched) > 0
        if active & switched:
            now = now - sizes[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            now = now + sizes[hit & (failing == 0)].sum(axis=0)
        left[active] = now
    return left


def order_steps(part: str, fails: np.ndarray, sizes: np.ndarray, letters: str) -> pd.DataFrame:
    """Every step of every order of the filters over one part's cells."""
    left = survivors(fails, sizes, len(letters))
    failing = [int(sizes[(fails >> k) & 1 == 1, 0].sum()) for k in range(len(letters))]
    alone = [int(sizes[fails == 2**k, 0].sum()) for k in range(len(letters))]
    rows, total = [], [0] * len(letters)
    for order in permutations(range(len(letters))):
        name, active = "".join(letters[k] for k in order), 0
        for step, k in enumerate(order, 1):
            kept = left[active | 1 << k]
            removed, good, toxic = (left[active] - kept).tolist()
            active |= 1 << k
            total[k] += removed
            rows.append((part, name, step, int(kept[0]), removed, failing[k] - removed, alone[k], good, toxic, k))
    steps = pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])
    steps["shapley"] = steps["shapley"].map(total.__getitem__)
    return steps


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None) -> DataFrame:
    """What each filter removes at each step of each order, for every ``lang`` of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. ``filters`` maps letters to
    failure conditions over ``text`` and ``words``; a document also fails ``E`` if its
    text is that of a smaller id, removed or not. Returns a row per part, order and
    step: documents ``kept`` after it and ``removed`` by it, those of its filter's
    failures that were gone before (``redundant``), those that fail nothing else
    (``unique_fails``), the good and toxic ones removed, and what the filter removes over
    all orders together (``shapley``; divide by their number for the mean).

    Null texts are empty and null languages the part ``''``. Rows with the same id are
    separate documents and no repeats of each other; one without an id repeats nothing.
    Several labels of an id count once. An empty table gives no rows.
    """
    filters = text_filters() if filters is None else filters
    letters = "".join(filters) + REPEATED
    if len(set(letters)) < len(letters) or factorial(len(letters)) > 5040:
        raise ValueError("filters need up to six different letters other than E")

    def walk(cells: pd.DataFrame) -> pd.DataFrame:
        sizes = cells[["n_docs", "n_good", "n_toxic"]].to_numpy(np.int64)
        return order_steps(cells["part"].iloc[0], cells["fails"].to_numpy(np.int64), sizes, letters)

    return failure_cells(docs, labels, filters).groupBy("part").applyInPandas(walk, STEPS)
