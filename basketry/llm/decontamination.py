"""Benchmark decontamination: find training documents that hold test items.

The test items form an inverted index with BM25 weights. Every document is cut into
overlapping passages long enough to hold any item whole, and each passage is a
query for all items that reach a set share of their own best score. As in
block-max WAND, each term's greatest weight, first over all items and then within
a block of items, bounds what a passage can score, so nearly all passages and
blocks are left before any item is scored. A hit counts only if both the item's
question and its answer occur in the passage, word by word in order, with few edits.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of an item's best possible score that a passage must reach.
SCORE_SHARE = 0.6
#: Share of the question's and of the answer's words that must be left unedited in the passage.
OVERLAP = 0.75
#: Items in one index; more items take more passes over the documents.
INDEX_ITEMS = 20_000
BLOCK_ITEMS = 32
K1, B = 1.2, 0.75

#: Upper case to lower case and punctuation to spaces, for ASCII; other characters stay.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def item_words(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


def _share_found(part: list[bytes], passage: list[bytes]) -> float:
    """One less the fewest word edits that turn ``part`` into some run of the passage's words, as a share of ``part``.

    Myers' bit-parallel search: bit k tells how the edits of the first k + 1 words differ from those of the first k.
    """
    if not part or b" " + b" ".join(part) + b" " in b" " + b" ".join(passage) + b" ":
        return 1.0
    places: dict[bytes, int] = {}
    for k, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << k
    every, last = (1 << len(part)) - 1, 1 << len(part) - 1
    more, less, edits = every, 0, len(part)
    fewest = edits
    for word in passage:
        same = places.get(word, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | ~(across | more) & every, more & across
        edits += bool(up & last) - bool(down & last)
        fewest = min(fewest, edits)
        up, down, kept = up << 1 & every, down << 1 & every, same | less
        more, less = down | ~(kept | up) & every, up & kept
    return 1 - fewest / len(part)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[k], starts[k] + 1, ...``, ``counts[k]`` of them, for each k in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class ItemIndex:
    """BM25 weights of test items by term, as shares of each item's best score.

    Items are ``(id, question, answer)``; without an answer, the second half of the
    question's words is taken for it. Items without words are left out.
    """

    def __init__(self, items: list[tuple[int, bytes | None, bytes | None]]):
        split = []
        for item, question, answer in items:
            ask, reply = item_words(question), item_words(answer)
            if not reply:
                half = (len(ask) + 1) // 2
                ask, reply = ask[:half], ask[half:]
            if ask or reply:
                split.append((item, ask, reply))
        split.sort(key=lambda x: len(x[1]) + len(x[2]))  # blocks of similar length bound tightly
        self.ids = [x[0] for x in split]
        self.parts = [(ask, reply) for _, ask, reply in split]
        counts = [Counter(ask + reply) for _, ask, reply in split]
        sizes = [sum(c.values()) for c in counts]
        self.longest = max(sizes, default=1)
        mean, n = sum(sizes) / max(1, len(sizes)), len(split)
        spread = Counter(term for c in counts for term in c)
        self.terms = {term: k for k, term in enumerate(spread)}
        rarity = {t: math.log(1 + (n - d + 0.5) / (d + 0.5)) for t, d in spread.items()}
        entries = []
        for item, (count, size) in enumerate(zip(counts, sizes)):
            weights = {t: rarity[t] * f * (K1 + 1) / (f + K1 * (1 - B + B * size / mean)) for t, f in count.items()}
            best = sum(weights.values())
            entries += [(self.terms[t], item, w / best) for t, w in weights.items()]
        entries.sort()
        term, self.item, self.weight = (np.array(x) for x in zip(*entries)) if entries else (np.empty(0, int),) * 3
        self.start = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.most = np.array([self.weight[a:b].max() for a, b in zip(self.start, self.start[1:])])
        # Per term, the greatest weight in each block that has the term.
        blocks: dict[tuple[int, int], float] = {}
        for t, item, w in entries:
            key = (t, item // BLOCK_ITEMS)
            blocks[key] = max(w, blocks.get(key, 0.0))
        block_term = np.array([t for t, _ in blocks], int)
        self.block = np.array([b for _, b in blocks], int)
        self.block_most = np.array(list(blocks.values()))
        self.block_start = np.searchsorted(block_term, np.arange(len(self.terms) + 1))
        self.n_blocks = -(-len(split) // BLOCK_ITEMS)

    def search(self, docs: list[list[bytes]], share: float = SCORE_SHARE) -> list[tuple[int, int, int, float]]:
        """``(document, first word, item, score)`` of every passage and item that reaches ``share``."""
        if not self.ids:
            return []
        get, none = self.terms.get, -1
        terms = np.array([get(w, none) for words in docs for w in words], np.int64)
        lengths = np.array([len(words) for words in docs])
        doc = np.repeat(np.arange(len(docs)), lengths)
        place = _spread(np.zeros(len(docs), np.int64), lengths)
        known = terms >= 0
        terms, doc, step = terms[known], doc[known], place[known] // self.longest
        # Passage k spans steps k and k + 1, so each word lies in passages k - 1 and k.
        width, n_terms = int(lengths.max(initial=0)) // self.longest + 2, len(self.terms)
        passage = np.concatenate([doc * width + step, doc * width + step + 1])
        pairs = np.unique(passage * n_terms + np.concatenate([terms, terms]))
        passage, terms = pairs // n_terms, pairs % n_terms
        names, passage = np.unique(passage, return_inverse=True)
        near = np.bincount(passage, self.most[terms], len(names)) >= share - 1e-9
        live = near[passage]
        passage, terms = passage[live], terms[live]
        # The same bound within each block of items.
        counts = self.block_start[terms + 1] - self.block_start[terms]
        at = _spread(self.block_start[terms], counts)
        cells, cell = np.unique(np.repeat(passage, counts) * self.n_blocks + self.block[at], return_inverse=True)
        cells = cells[np.bincount(cell, self.block_most[at], len(cells)) >= share - 1e-9]
        if not len(cells):
            return []
        live = np.isin(passage, cells // self.n_blocks)
        passage, terms = passage[live], terms[live]
        counts = self.start[terms + 1] - self.start[terms]
        at, owner = _spread(self.start[terms], counts), np.repeat(passage, counts)
        live = np.isin(owner * self.n_blocks + self.item[at] // BLOCK_ITEMS, cells)
        at, owner = at[live], owner[live]
        hits, hit = np.unique(owner * len(self.ids) + self.item[at], return_inverse=True)
        scores = np.bincount(hit, self.weight[at], len(hits))
        found = scores >= share - 1e-9
        out = []
        for key, score in zip(hits[found].tolist(), scores[found].tolist()):
            name, item = int(names[key // len(self.ids)]), key % len(self.ids)
            out.append((name // width, (name % width - 1) * self.longest, item, score))
        return out

    def leaks(self, texts: list[bytes | None], share: float, overlap: float) -> list[tuple[int, int, float, float, float]]:
        """``(document, item id, score, question overlap, answer overlap)``, the best passage of each pair."""
        docs = [item_words(t) for t in texts]
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for doc, first, item, score in self.search(docs, share):
            passage = docs[doc][max(0, first) : first + 2 * self.longest]
            ask, reply = (_share_found(part, passage) for part in self.parts[item])
            if min(ask, reply) >= overlap:
                best[doc, item] = max(best.get((doc, item), (0.0, 0.0, 0.0)), (score, ask, reply))
        return [(doc, self.ids[item], *values) for (doc, item), values in sorted(best.items())]


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of at most ``INDEX_ITEMS`` items each; the driver reads the items one after the other."""
    answer = F.col("answer").cast("string") if "answer" in items.columns else F.lit(None).cast("string")
    rows = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"), answer.alias("answer"))
    held: list[tuple[int, bytes | None, bytes | None]] = []
    for row in rows.toLocalIterator():
        held.append((row[0], *(x.encode() if x is not None else None for x in row[1:])))
        if len(held) == INDEX_ITEMS:
            yield ItemIndex(held)
            held = []
    if held:
        yield ItemIndex(held)


def _small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def find_leaks(docs: DataFrame, items: DataFrame, share: float = SCORE_SHARE, overlap: float = OVERLAP) -> DataFrame:
    """Every test item that a document holds: ``doc_id, item_id, score, question_overlap, answer_overlap``.

    ``docs`` has ``doc_id`` and ``text``; ``items`` has ``item_id``, ``text`` and
    optionally ``answer``; other columns are ignored. Every passage of every
    whole text is searched. Null and empty texts hold nothing; items without words
    are never found. Rows with the same id are separate documents. Without items
    or documents the result is empty.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    out = spark.createDataFrame([], schema)
    for index in _indexes(items):

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in _small(batches):
                found = index.leaks(batch.column("text").cast(pa.binary()).to_pylist(), share, overlap)
                at, item, score, ask, reply = zip(*found) if found else ((),) * 5
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(at, pa.int64())),
                        "item_id": pa.array(item, pa.int64()),
                        "score": pa.array(score, pa.float64()),
                        "question_overlap": pa.array(ask, pa.float64()),
                        "answer_overlap": pa.array(reply, pa.float64()),
                    }
                )

        out = out.union(texts.mapInArrow(scan, schema))
    return out


def drop_leaks(docs: DataFrame, items: DataFrame, share: float = SCORE_SHARE, overlap: float = OVERLAP) -> DataFrame:
    """The documents that hold no test item, with all their columns; see ``find_leaks``."""
    for index in _indexes(items):

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in _small(batches):
                found = index.leaks(batch.column("text").cast(pa.binary()).to_pylist(), share, overlap)
                kept = np.ones(batch.num_rows, bool)
                kept[[f[0] for f in found]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
