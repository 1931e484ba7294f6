"""License notices in documents, found by votes for diagonals.

Every run of three words of every text is joined to the places where a license wording
has the same run. A copy of the wording gives many such pairs, all with the same offset
between both places: a diagonal. Where words were put in or left out, the copy goes on
along a neighbouring diagonal, so the votes of neighbours count together. What has enough
votes is compared with the wording word by word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.license_texts import LICENSE_TEXTS
from basketry.session import stored

#: Words in a run.
RUN = 3
#: Diagonals at most so many words apart vote together.
DRIFT = 4
#: Share of a wording's runs that must be found before words are compared.
LEAST_VOTES = 0.3
#: Least share of words that a found notice and its wording have in common.
LEAST_SCORE = 0.8
#: Wordings with up to so many words are broadcast, a few MB at most.
BROADCAST_WORDS = 100_000

#: Phrases that name a license wherever their words follow each other.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

SPANS = "array<struct<label: string, first: bigint, last: bigint, score: double>>"
SPAN_TYPE = pa.list_(pa.struct({"label": pa.string(), "first": pa.int64(), "last": pa.int64(), "score": pa.float64()}))


def license_words(text: Column) -> Column:
    """Letters and digits in lower case; other ASCII characters only separate words."""
    return F.array_remove(F.split(F.lower(text), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, words``: ids alone may repeat."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), license_words(text).alias("words"))


def _runs(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys, at, run``: the hash of the words from each place ``at`` on."""
    places = F.when(F.size("words") >= RUN, F.sequence(F.lit(1), F.size("words") - RUN + 1))
    runs = F.transform(places, lambda k: F.xxhash64(F.slice("words", k, RUN)))
    return texts.select(*keys, F.posexplode(runs).alias("at", "run"))


def _candidates(texts: DataFrame, wordings: DataFrame, small: bool) -> DataFrame:
    """``doc_id, text_hash, found``: the wordings that each text may hold and where they would start."""
    runs = _runs(wordings, "wording", "words").select("wording", F.size("words").alias("length"), F.col("at").alias("there"), "run")
    pairs = _runs(texts, "doc_id", "text_hash").join(F.broadcast(runs) if small else runs, "run")
    keys = ["doc_id", "text_hash", "wording", "length"]
    votes = pairs.groupBy(*keys, (F.col("at") - F.col("there")).alias("shift")).agg(F.count("*").alias("votes"))
    near = Window.partitionBy(*keys).orderBy("shift").rangeBetween(-DRIFT, DRIFT)
    merged = votes.withColumn("together", F.sum("votes").over(near))
    # Of neighbours, the one with the most votes stands for all.
    rank = F.struct("together", "votes", -F.col("shift"))
    leading = merged.withColumn("leads", F.max(rank).over(near) == rank)
    enough = F.col("together") >= LEAST_VOTES * (F.col("length") - RUN + 1)
    found = F.sort_array(F.collect_list(F.struct("shift", "wording", "length"))).alias("found")
    return leading.where(F.col("leads") & enough).groupBy("doc_id", "text_hash").agg(found)


def compare_words(words: Sequence[str], wording: Sequence[str]) -> tuple[int, int, float]:
    """First and last place in ``words`` of what it shares with ``wording``, and the share in common.

    Single words in common don't count: most texts share a few.
    """
    blocks = [b for b in SequenceMatcher(None, words, wording, autojunk=False).get_matching_blocks() if b.size > 1]
    if not blocks:
        return 0, 0, 0.0
    first, end = blocks[0].a, blocks[-1].a + blocks[-1].size
    return first, end - 1, 2 * sum(b.size for b in blocks) / (end - first + len(wording))


def _apart(spans: list[tuple]) -> list[dict]:
    """Of overlapping spans the one with most words in common, in text order; ``spans`` have these first."""
    ends: list[int] = []
    kept: list[dict] = []
    for score, label, first, last in spans:
        k = bisect_left(ends, first)
        if k == len(ends) or last < kept[k]["first"]:
            ends.insert(k, last)
            kept.insert(k, {"label": label, "first": first, "last": last, "score": score})
    return kept


def _verify(wordings: Sequence[tuple[str, list[str]]]):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checked = []
            for parts in batch.column("parts").to_pylist():
                spans = []
                for part in parts:
                    label, wording = wordings[part["wording"]]
                    first, last, score = compare_words(part["words"], wording)
                    if score >= LEAST_SCORE:
                        shared = score * (last - first + 1 + len(wording))
                        spans.append((-shared, -score, label, part["start"] + first, part["start"] + last))
                checked.append(_apart([(-score, *place) for _, score, *place in sorted(spans)]))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "spans": pa.array(checked, SPAN_TYPE)}
            )

    return verify


def _same_text(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))


def license_spans(docs: DataFrame, texts: Sequence[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """``doc_id, text_hash, spans`` of the documents that hold one of ``texts`` (label, wording), or nearly.

    Spans name their first and last word, from 0, and do not overlap. Wordings with fewer
    words than a run are never found.
    """
    given = docs.sparkSession.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "wording int, text string")
    wordings = given.select("wording", license_words(F.col("text")).alias("words"))
    # The list is an argument, so it and its words are on the driver already.
    lists = [(label, words) for (label, _), words in zip(texts, [r.words for r in wordings.orderBy("wording").collect()])]
    small = sum(len(words) for _, words in lists) <= BROADCAST_WORDS
    found = stored(_candidates(_texts(docs), wordings, small), "license-candidates")
    held = _texts(docs).alias("d").join(found.alias("f"), _same_text("d", "f")).select("d.*", "found")

    def part(place: Column) -> Column:
        start = F.greatest(place["shift"] - DRIFT, F.lit(0))
        words = F.slice("words", start + 1, place["shift"] + place["length"] + DRIFT - start)
        return F.struct(place["wording"].alias("wording"), start.cast("bigint").alias("start"), words.alias("words"))

    parts = held.select("doc_id", "text_hash", F.transform("found", part).alias("parts"))
    checked = parts.mapInArrow(_verify(lists), f"doc_id bigint, text_hash bigint, spans {SPANS}")
    return checked.where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])


def _phrase_places(words: Column, phrases: Mapping[str, str]) -> dict[str, Column]:
    """How often the phrases occur in a text, where first and last, and their labels."""
    line = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    def spaces(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))

    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        count = F.regexp_count(line, F.lit(f" {phrase}(?= )"))
        # Every word is followed by one space, so spaces count the words before and after a place.
        before, after = (spaces(F.substring_index(line, f" {phrase} ", k)) for k in (1, -1))
        counts.append(count)
        firsts.append(F.when(count > 0, before))
        lasts.append(F.when(count > 0, F.size(words) - after - len(phrase.split())))
        labels.append(F.when(count > 0, F.lit(label)))
    return {
        "n_phrases": sum(counts[1:], counts[0]).cast("bigint"),
        "first_word": F.array_min(F.array(*firsts)).cast("bigint"),
        "last_word": F.array_max(F.array(*lasts)).cast("bigint"),
        "phrase_labels": F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))),
    }


def find_licenses(
    docs: DataFrame, texts: Sequence[tuple[str, str]] = LICENSE_TEXTS, phrases: Mapping[str, str] = PHRASES
) -> DataFrame:
    """License notices of every whole text, one row per row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    n_words``; the places of ``phrases`` (``n_phrases, first_word, last_word,
    phrase_labels``); ``labels`` of phrases and wordings together; ``score``, the best
    agreement with a wording, 0 without one; and ``spans`` as in ``license_spans``. Words
    count from 0. Null texts are empty; texts without a notice have no labels, no places
    and an empty list of spans. Rows with the same id and text get the same result.
    """
    measured = _texts(docs).select("doc_id", "text_hash", F.size("words").cast("bigint").alias("n_words"), *[
        column.alias(name) for name, column in _phrase_places(F.col("words"), phrases).items()
    ])
    spans = license_spans(docs, texts)
    found = measured.alias("d").join(spans.alias("s"), _same_text("d", "s"), "left")
    places = F.coalesce("spans", F.array().cast(SPANS))
    out = found.select("d.*", places.alias("spans"))
    labels = F.array_sort(F.array_union("phrase_labels", F.transform("spans", lambda s: s["label"])))
    score = F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0))
    names = ["doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels"]
    return out.select(*names, labels.alias("labels"), score.alias("score"), "spans")
