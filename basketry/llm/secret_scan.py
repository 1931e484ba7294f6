"""Secret scans: find credentials in whole texts without running every pattern everywhere.

One Aho-Corasick pass finds the few places where a credential's fixed part occurs;
a pattern is tried only there, anchored at the hit. Kinds whose format carries a
checksum are kept only when it is right, which removes look-alikes. Long
hexadecimal runs have no fixed part and are searched for directly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans at one place are listed; the first three need no checksum.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_GITHUB = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")
_ASSIGN = re.compile(
    "(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII
)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{32,}")
_CHECKED = re.compile("(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(body: str) -> str:
    """The six closing characters of a GitHub or npm token: the body's CRC-32 in base 62."""
    value, out = zlib.crc32(body.encode()), ""
    while len(out) < 6:
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out


def _automaton():
    import ahocorasick

    words = ahocorasick.Automaton()
    for kind, prefixes in (("assign", _NAMES), ("access", ("akia",)), ("github", _GITHUB), ("npm", ("npm_",))):
        for prefix in prefixes:
            words.add_word(prefix, (kind, len(prefix)))
    words.make_automaton()
    return words


def find_secrets(text: str, words) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret, by start, then kind; offsets count code points."""
    found = [("hex", *m.span()) for m in _HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)  # matches of a kind don't overlap
    # Lower-casing bytes changes A-Z only and so keeps every offset.
    hits = words.iter(text.encode().lower().decode())
    for start, kind in sorted((end + 1 - length, kind) for end, (kind, length) in hits):
        if start < free[kind]:
            continue
        pattern = _ASSIGN if kind == "assign" else _ACCESS if kind == "access" else _CHECKED
        match = pattern.match(text, start)
        if not match:
            continue
        free[kind] = match.end()
        if kind == "assign":
            good = len(match[1]) >= 8
        elif kind == "access":
            good = len(match[0]) >= 16
        else:
            good = token_checksum(match[1]) == match[2]
        if good:
            found.append((kind, *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = _automaton()
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        spans = [
            [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text.as_py() or "", words)]
            for text in batch.column("text")
        ]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, pa.list_(kind))})


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every whole text: ``doc_id, spans`` (array of kind, start, end).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each row is
    scanned by itself; null and empty texts have no spans. Nothing is shuffled.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scan, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in spans:
        if end <= at:
            continue
        out += [text[at:start], f"[{kind}]"] if start >= at else []
        at = end
    return "".join([*out, text[at:]])
