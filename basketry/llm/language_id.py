"""Language identification from averaged subword embeddings.

A text's byte n-grams are hashed to buckets, each bucket has a small vector, and the
text is the average of its n-grams' vectors; a linear softmax layer names the
language. Vectors and layer are trained together by stochastic gradient descent in
numpy on a bounded sample of labelled documents. A held-back part of the sample
sets the softmax temperature and the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents per language that the model learns from.
SAMPLE_PER_LANGUAGE = 1_000
BUCKETS = 1 << 13
WIDTH = 16
GRAMS = (1, 2, 3, 4)
#: Accepted predictions are right at least this often on the held-back sample.
ACCEPTED_ACCURACY = 0.99
UNKNOWN = "und"

#: ASCII characters other than letters become spaces.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def gram_shares(text: str) -> np.ndarray:
    """The share of each bucket among the whole text's hashed n-grams."""
    body = b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())
    codes = np.frombuffer(b" " + body + b" ", np.uint8).astype(np.uint32)
    counts, grams = np.zeros(BUCKETS), np.zeros(len(codes), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        if len(codes) < n:
            break
        # The n-gram from each place on: one more byte for the (n-1)-gram there.
        grams = grams[: len(codes) - n + 1] * np.uint32(16777619) + codes[n - 1 :] + np.uint32(1)
        if n in GRAMS:
            mixed = grams * np.uint32(2654435761)
            counts += np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    return (counts / counts.sum()).astype(np.float32)


class LanguageModel:
    def __init__(self, languages: list[str], vectors: np.ndarray, layer: np.ndarray):
        self.languages, self.vectors, self.layer = languages, vectors, layer
        self.temperature, self.threshold = 1.0, 0.0

    def scores(self, shares: np.ndarray) -> np.ndarray:
        logits = shares @ self.vectors @ self.layer / self.temperature
        logits = np.exp(logits - logits.max(1, keepdims=True))
        return logits / logits.sum(1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 30, rate: float = 20.0, seed: int = 3) -> LanguageModel:
    """Train on texts with letters; every fifth is held back to calibrate scores and rejection."""
    languages = sorted(set(labels))
    shares = np.stack([gram_shares(t) for t in texts]) if texts else np.zeros((0, BUCKETS), np.float32)
    goal = np.array([languages.index(x) for x in labels], int)
    draw = np.random.default_rng(seed)
    model = LanguageModel(
        languages,
        draw.normal(0, 0.3, (BUCKETS, WIDTH)).astype(np.float32),
        draw.normal(0, 0.3, (WIDTH, len(languages))).astype(np.float32),
    )
    order = draw.permutation(len(texts))
    held, train = order[::5], np.setdiff1d(order, order[::5]) if len(order) > 20 else order
    weight = len(labels) / np.maximum(1, np.bincount(goal, minlength=len(languages))) / max(1, len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(draw.permutation(train), max(1, len(train) // 32)):
            if not len(batch):
                continue
            hidden = shares[batch] @ model.vectors
            logits = hidden @ model.layer
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(batch)), goal[batch]] -= 1
            error *= (weight[goal[batch]] / len(batch))[:, None]
            back = error @ model.layer.T
            model.layer -= np.float32(step * 0.05) * (hidden.T @ error)
            model.vectors -= np.float32(step) * (shares[batch].T @ back)
    if len(held):
        def loss(temperature: float) -> float:
            model.temperature = temperature
            return float(-np.log(model.scores(shares[held])[np.arange(len(held)), goal[held]] + 1e-9).mean())

        model.temperature = min((0.1, 0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
        scores = model.scores(shares[held])
        best, right = scores.max(1), scores.argmax(1) == goal[held]
        rank = np.argsort(-best)
        accuracy = np.cumsum(right[rank]) / np.arange(1, len(rank) + 1)
        # The highest score from which on accuracy falls short for good; 0 if it never does.
        short = np.max(np.flatnonzero(accuracy >= ACCEPTED_ACCURACY), initial=-1) + 1
        model.threshold = float(best[rank[short]]) if short < len(rank) else 0.0
    return model


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``per_language`` documents of each value of ``lang``; None without labelled text.

    Only that sample reaches the driver. Rows with null text or label, or without a
    letter, are not used.
    """
    usable = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = {lang: min(1.0, per_language / n) for lang, n in counts.items()}
    sample = usable.sampleBy("lang", shares, seed=11).collect() or usable.limit(per_language).collect()
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict every whole text's language: ``doc_id, lang_pred, score, accepted``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A text that is
    null or has no letter is ``und`` with score 0, as is every text if there was
    nothing to learn from. ``accepted`` is false where the score does not
    exceed the calibrated threshold.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            texts = batch.column("text")
            some = [k for k in range(batch.num_rows) if model and any(map(str.isalpha, texts[k].as_py() or ""))]
            for first in range(0, len(some), 500):
                part = some[first : first + 500]
                found = model.scores(np.stack([gram_shares(texts[k].as_py()) for k in part]))
                for k, row in zip(part, found):
                    names[k], scores[k] = model.languages[int(row.argmax())], float(row.max())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "lang_pred": pa.array(names, pa.string()),
                    "score": pa.array(scores),
                    "accepted": pa.array(scores > (model.threshold if model else 0.0)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double, accepted boolean")
