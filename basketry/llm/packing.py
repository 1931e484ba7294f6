"""Packing by powers of two: training sequences without padding or mixed documents.

A document of n tokens is cut into pieces whose lengths are the powers of two that
n is the sum of, after as many pieces of the full length as fit. Each piece is a
sequence of its own, so no sequence crosses documents, and a batch drawn from
pieces of one length needs no padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TOKENS = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a task remembers, about 100 MB.
REMEMBERED_WORDS = 400_000

#: Letters that case folding and Unicode composition leave alone once lower-cased.
_LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþß"
#: A word of those letters with marks behind it; the tokenizer splits such a word just there.
_PLAIN = re.compile(f"([{_LETTERS}{_LETTERS[:-1].upper()}]*)([!-&(-/:-@\\[-`{{-~]*)")


def default_tokenizer() -> str:
    """The word-end BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordIds(dict):
    """Token ids (little-endian 32-bit) by UTF-8 word, computed when first asked for.

    The tokenizer drops white space and never joins what it separates, so a text's
    ids are its words' ids in a row. Most words are letters followed by marks,
    which are two lookups in the vocabulary's merges; any other word, and any that
    holds a special token's brackets, takes the tokenizer's whole path.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.table = {ord(c): cut(c)[0][0] for c in _LETTERS}
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(part.translate(self.table)))
            self.parts[part] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.parts = {"": b""}
        text = word.decode()
        plain = _PLAIN.fullmatch(text) if "<|" not in text else None
        if plain:
            ids = self._part(plain[1].lower()) + self._part(plain[2])
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = b"".join(i.to_bytes(4, "little") for i in found)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def piece_lengths(tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first, none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def _packer(path: str, longest: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(path), end_id.to_bytes(4, "little")
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            rows: list[tuple[int, int, int, int, bytes]] = []
            held = 0
            for at in range(batch.num_rows):
                ids = words.encode(texts[at].as_py() or b"") + end
                start = 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append((at, start, length, len(ids) // 4, ids[4 * start : 4 * (start + length)]))
                    start += length
                held += len(ids)
                if held > 16_000_000 or at == batch.num_rows - 1:
                    index, starts, lengths, totals, pieces = zip(*rows)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": batch.column("doc_id").take(pa.array(index)),
                            "start": pa.array(starts, pa.int64()),
                            "length": pa.array(lengths, pa.int64()),
                            "doc_tokens": pa.array(totals, pa.int64()),
                            "ids": pa.array(pieces, pa.binary()),
                        }
                    )
                    rows, held = [], 0

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    longest: int = MAX_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Cut every document's tokens into sequences of power-of-two length.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each text is
    tokenized whole and closed with ``end_id``; a null or empty text is that id
    alone. Returns one row per piece: ``doc_id, start`` (tokens of the document
    before it), ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit)
    and ``sequence_id``, unique per piece. Nothing is shuffled. ``longest`` is a
    power of two. Rows with the same id are separate documents.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = texts.mapInArrow(
        _packer(tokenizer_path or default_tokenizer(), longest, end_id),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_by_length(pieces: DataFrame, path: str) -> None:
    """Write sequences into one folder per length, from which batches are drawn without padding."""
    pieces.write.partitionBy("length").parquet(path)
